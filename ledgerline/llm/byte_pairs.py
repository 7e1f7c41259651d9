"""Byte-pair encoding with forced boundaries, and decoding.

A byte pair that occurs inside no vocabulary token can never end up within one token, so the text can
be cut there. The fragments are encoded independently and their ids concatenated. Since natural text
repeats its words, each task keeps the ids of the pieces it has met.

Token ids are packed as little-endian unsigned 32-bit integers in one binary value per text, the layout
of training shards: four bytes per token. A null text is an empty text: no ids, and it decodes to ''.
The texts of the vocabulary's special tokens, where they occur in a text, become those tokens.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level vocabularies cut a text into pieces before any merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# About the most bytes of pieces and their ids that a task remembers; beyond that it starts afresh.
REMEMBERED_BYTES = 32 << 20
# What Python needs for a remembered piece besides its letters and ids.
_PIECE_BYTES = 140


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes of Latin-1 stand for themselves; the others take the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class BytePairs(dict):
    """Packed token ids by piece of text, filled as pieces are met."""

    def __init__(self, vocabulary_json: str):
        super().__init__()
        self.remembered = 0
        rules = json.loads(vocabulary_json)
        letters = byte_letters()
        self.letters = str.maketrans(dict(enumerate(letters)))
        self.merges = Tokenizer.from_str(vocabulary_json).model  # the merge rules alone, without any splitting
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.joined = {token[i : i + 2] for token in rules["model"]["vocab"] for i in range(len(token) - 1)}
        # Longer special tokens first, so that none hides another that begins with it.
        specials = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(map(re.escape, specials))})") if specials else None

    def fragments(self, letters: str) -> list[str]:
        """A piece, as the letters of its bytes, cut at every pair that no vocabulary token holds."""
        joined = self.joined
        cuts = [i for i in range(1, len(letters)) if letters[i - 1 : i + 1] not in joined]
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])] if cuts else [letters]

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for fragment in self.fragments(letters) for token in self.merges.tokenize(fragment)]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self.remembered += len(piece) + len(packed) + _PIECE_BYTES
        return packed

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.remembered > REMEMBERED_BYTES:
            self.clear()
            self.remembered = 0
        if self.specials is None or not self.specials.search(text):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        return b"".join(
            struct.pack("<I", self.special[part]) if part in self.special else b"".join(map(self.__getitem__, PIECES.findall(part)))
            for part in self.specials.split(text)
        )


def token_bytes(vocabulary_json: str) -> list[bytes]:
    """What each token id stands for."""
    rules = json.loads(vocabulary_json)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in rules["model"]["vocab"].items() if token not in special}
    tokens |= {i: content.encode() for content, i in special.items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _decode(packed: bytes, tokens: list[bytes]) -> str:
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def _read_shipped(file_name: str) -> str:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return f.read()


# A Python worker keeps these from task to task. One that only decodes needs no merge rules.
@lru_cache(maxsize=1)
def _codec(file_name: str) -> BytePairs:
    return BytePairs(_read_shipped(file_name))


@lru_cache(maxsize=1)
def _tokens(file_name: str) -> list[bytes]:
    return token_bytes(_read_shipped(file_name))


def _shipped(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rpartition("/")[2]


def encode_text(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Packed token ids of each whole text, by the byte-level vocabulary file at ``vocabulary``."""
    name = _shipped(spark, vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(name)
        return pa.array([codec.encode(t.as_py()) for t in texts], pa.binary())

    return encode(text)


def decode_tokens(spark: SparkSession, token_ids: Column, vocabulary: str) -> Column:
    """The text that packed token ids stand for; special tokens decode to their own text."""
    name = _shipped(spark, vocabulary)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        tokens = _tokens(name)
        return pa.array([_decode(p.as_py(), tokens) for p in packed], pa.string())

    # Given the result of another Python function as it is, Spark would run that function again just for this one.
    return decode(F.coalesce(token_ids, F.lit(b"")))
