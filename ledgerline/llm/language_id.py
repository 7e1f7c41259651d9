"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from its code point alone. A letter trigram's vector
binds three of them: each is rotated by its place and they are multiplied. A text's profile bundles (adds)
the vectors of all its trigrams, a language's prototype those of its training texts, and a text is given the
language whose prototype has the largest cosine with its profile. The prototypes' common part, which tells
nothing apart, is taken off both first.

Runs of characters that are no letters count as one space, and letters are lower-cased. A null text or one
without letters is ``und`` with score 0. The score is the cosine, with negative ones as 0. Equal cosines go
to the language that sorts first. If no language was learnt, texts with letters have a null language and score 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 1024
# About so many texts of each language make its prototype.
TEXTS_PER_LANGUAGE = 1000
UNKNOWN = "und"
# Texts whose trigrams are turned into vectors together.
_BLOCK = 64
# Trigrams whose vectors are in memory together.
_SLICE = 4096
_SPACE = 32


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@lru_cache(maxsize=4096)
def letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of a text, each as one number of 21 bits a letter, and their counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letters = _is_letter()[codes]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([_SPACE], np.where(letters, codes, _SPACE), [_SPACE]))
    codes = codes[np.concatenate(([True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)))]
    return np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)


def trigram_vectors(codes: np.ndarray) -> np.ndarray:
    """One bound vector per trigram."""
    out = np.ones((len(codes), DIMENSIONS), np.int8)
    for place in range(3):
        letters, which = np.unique((codes >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(letter_vector(int(c)), place) for c in letters])[which]
    return out


def profiles(texts: list[str | None]) -> np.ndarray:
    """One bundled vector per text, of length 1 or, without letters, 0."""
    counted = [trigrams(t) for t in texts]
    codes, where = np.unique(np.concatenate([c for c, _ in counted]), return_inverse=True)
    if not len(codes):
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    rows = np.repeat(np.arange(len(texts)), [len(c) for c, _ in counted])
    counts = np.zeros((len(texts), len(codes)), np.float32)
    counts[rows, where] = np.concatenate([n for _, n in counted])
    bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(codes), _SLICE):
        bundled += counts[:, at : at + _SLICE] @ trigram_vectors(codes[at : at + _SLICE]).astype(np.float32)
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


def learn_prototypes(
    training: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", per_language: int = TEXTS_PER_LANGUAGE
) -> dict[str, list[float]]:
    """Each language's prototype, from about ``per_language`` of its texts, or all if it has fewer.

    A hash of their keys chooses the texts, so that the choice does not depend on the order of rows. Rows with
    a null text or language are left out. Returns one short vector per language.
    """
    labelled = training.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = labelled.groupBy(F.col(language).alias("language")).count().collect()
    if not sizes:
        return {}
    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["language"], min(1.0, per_language / row["count"]))])
    chance = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 11) / F.lit(2.0**53)
    sample = labelled.where(chance < shares[F.col(language)])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at in range(0, len(texts), _BLOCK):
                for name, vector in zip(languages[at : at + _BLOCK], profiles(texts[at : at + _BLOCK])):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"language": [name] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})

    bundled = sample.select(text, F.col(language).alias("language")).mapInArrow(bundle, "language string, place int, value double")
    totals = bundled.groupBy("language", "place").agg(F.sum("value").alias("value"))
    rows = totals.groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")).collect()
    return {row["language"]: [x["value"] for x in row["vector"]] for row in rows}


def predict_language(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """A struct of the predicted ``language`` of each whole text and its ``score`` from 0 to 1."""
    names = sorted(prototypes)
    vectors = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    common = vectors.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS, np.float32)
    vectors = vectors - common
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf(T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        found: list[str | None] = []
        scores: list[float] = []
        for at in range(0, len(texts), _BLOCK):
            own = profiles(texts[at : at + _BLOCK].to_pylist())
            letters = own.any(axis=1)
            own = own - common
            own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
            cosines = own @ vectors.T if names else np.zeros((len(own), 1))
            best = cosines.argmax(axis=1)
            found += [(names[b] if names else None) if any_letter else UNKNOWN for b, any_letter in zip(best, letters)]
            scores += np.where(letters, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float).tolist()
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    return predict(text)
