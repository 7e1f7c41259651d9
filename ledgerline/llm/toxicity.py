"""Toxicity scores by logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

A text's features are its words, its words cut to their first bytes (so that inflected forms of a word share a
feature), and its pairs of words that follow each other directly or with one or two words between. Each is hashed
to one of ``2**BITS`` weights and counts once however often it occurs. FTRL-proximal goes through the labelled texts
one by one with a learning rate of its own for each weight, and keeps weights with little evidence at exactly 0, so
that the model stays small enough to send to every task.

Training is distributed: up to about ``LABELLED_TEXTS`` labelled texts are dealt out at random in parts of about
``PART_BYTES``, each part trains its own weights in one task, and the weights are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 22
STEMS = (4, 5, 6)
GAPS = (1, 2, 3)
# A model learns from about so many labelled texts, or all if there are fewer.
LABELLED_TEXTS = 100_000
PART_BYTES = 32 << 20
PASSES = 3
# Texts of a part that must share a feature before it gets a weight.
LEAST_TEXTS = 5
# FTRL-proximal's learning rate, its damping, and the penalty on weights.
RATE, DAMPING, L1 = 1.0, 1.0, 2.0
# Characters hashed together.
_BLOCK = 1 << 19

_BETWEEN_WORDS = re.compile(r"[\W_]+")
_BASE = 0x9E3779B97F4A7C15
_MIXER = np.uint64(0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=2)
def _powers(doublings: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**doublings`` powers of the hash base, and of its inverse, modulo 2**64."""
    steps = [np.full(1 << doublings, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    for step in steps:
        step[0] = 1
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


def _folded(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _MIXER + np.uint64(kind * _BASE % 2**64)
    return (((mixed ^ (mixed >> np.uint64(32))) * _MIXER) >> np.uint64(64 - BITS)).astype(np.int64)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, a few together, or one long text alone; null ones as empty."""
    block: list[str] = []
    size = 0
    for text in texts:
        text = text.as_py() or ""
        if block and size + len(text) > _BLOCK:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _different(numbers: np.ndarray) -> np.ndarray:
    """The different numbers in order; sorting them is much faster than ``numpy.unique``."""
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) != 0]


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of some texts, repeats included: for each, the number of its text and of its weight."""
    words = [_BETWEEN_WORDS.sub(" ", text.lower()).encode() for text in texts]
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    edges = np.diff(data != 32, prepend=False, append=False).nonzero()[0]
    start, end = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(w) + 1 for w in words]), start, side="right")
    # Every stretch of bytes has a polynomial hash, which differences of running sums give.
    powers, inverse = _powers(max(int(len(data)).bit_length(), 20))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[: len(data)], dtype=np.uint64)])
    own = (sums[end] - sums[start]) * inverse[start]
    owners, found = [owner], [_folded(own, 0)]
    for stem in STEMS:
        long = (end - start >= stem).nonzero()[0]
        owners.append(owner[long])
        found.append(_folded((sums[start[long] + stem] - sums[start[long]]) * inverse[start[long]], stem))
    for gap in GAPS:
        pair = (owner[gap:] == owner[:-gap]).nonzero()[0]
        owners.append(owner[pair])
        found.append(_folded(own[pair] * _MIXER + own[pair + gap], 8 + gap))
    return np.concatenate(owners), np.concatenate(found)


class Ftrl:
    """FTRL-proximal for logistic loss on features that are there or not; the last weight is the constant."""

    def __init__(self, size: int) -> None:
        self.pull = np.zeros(size + 1)
        self.squares = np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        return -np.sign(pull) * np.maximum(np.abs(pull) - L1, 0) * RATE / (DAMPING + np.sqrt(self.squares[at]))

    def learn(self, at: np.ndarray, label: bool) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        squares = self.squares[at]
        grown = squares + error * error
        self.pull[at] += error - (np.sqrt(grown) - np.sqrt(squares)) / RATE * weights
        self.squares[at] = grown


def train_part(texts: Iterator[list[str]], labels: list[bool]) -> np.ndarray:
    """The weights that one part's texts give, and last the constant."""
    rows, counts = [], np.zeros(1 << BITS, np.int32)
    for block in texts:
        owners, found = features(block)
        different = _different(owners << BITS | found)
        found = (different & ((1 << BITS) - 1)).astype(np.int32)
        counts += np.bincount(found, minlength=1 << BITS).astype(np.int32)
        rows += np.split(found, np.searchsorted(different >> BITS, np.arange(1, len(block))))
    model = Ftrl(1 << BITS)
    shared = counts >= LEAST_TEXTS
    rows = [np.append(row[shared[row]], np.int32(1 << BITS)) for row in rows]
    for _ in range(PASSES):
        for at, label in zip(rows, labels):
            model.learn(at, label)
    return model.weights()


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels: list[bool] = []

    def texts() -> Iterator[list[str]]:
        for batch in batches:
            labels.extend(batch.column(1).to_pylist())
            yield from _blocks(batch.column(0))

    weights = train_part(texts(), labels)
    if labels:
        kept = np.union1d(weights.nonzero()[0], [1 << BITS])  # the constant is there even where it is 0
        yield pa.RecordBatch.from_pydict({"feature": kept.astype(np.int32), "weight": weights[kept]})


def train_toxicity(
    documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", most: int = LABELLED_TEXTS
) -> np.ndarray:
    """Weights learnt from ``documents`` that ``labels`` marks with 1 (toxic) or 0, found by ``key``.

    A hash of their keys chooses about ``most`` labels if there are more. A key with both labels counts as toxic.
    Rows with a null key or label are left out, null texts count as empty, and repeated documents count each time.
    Without labelled documents all weights are 0, so that every text scores 0.5.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("id")).agg((F.max(label) > 0).alias("label"))
    chance = F.shiftrightunsigned(F.xxhash64("id", F.lit("toxicity")), 11) / F.lit(2.0**53)
    # The chosen labels are few, so the texts of all other documents stay where they are.
    chosen = F.broadcast(marked.where(chance < min(1.0, most / max(marked.count(), 1))))
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(chosen, "id")
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    dealt = rows.withColumn("order", F.xxhash64("id", "text")).repartition(int(size // PART_BYTES) + 1, "order").sortWithinPartitions("order")
    trained = dealt.select("text", "label").mapInArrow(_train, "feature int, weight double")
    # One row for each weight at most: a size that does not depend on the texts.
    summed = trained.groupBy("feature").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).toArrow()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    if len(summed):
        weights[summed["feature"].to_numpy()] = summed["weight"].to_numpy() / summed["n"].to_numpy().max()
    return weights


class Scorer:
    """Trained weights, sent as the few that are not 0 and spread out where they are used."""

    def __init__(self, weights: np.ndarray) -> None:
        self.places = weights[:-1].nonzero()[0].astype(np.int32)
        self.values, self.constant = weights[self.places], float(weights[-1])

    @cached_property
    def weights(self) -> np.ndarray:
        full = np.zeros(1 << BITS, np.float32)
        full[self.places] = self.values
        return full

    def chances(self, texts: pa.Array) -> np.ndarray:
        sums = [np.zeros(0)]
        for block in _blocks(texts):
            owners, found = features(block)
            weighty = self.weights[found] != 0
            different = _different(owners[weighty] << BITS | found[weighty])
            sums.append(np.bincount(different >> BITS, self.weights[different & ((1 << BITS) - 1)], minlength=len(block)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + self.constant, -35, 35)))


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """How likely each whole text is toxic, from 0 to 1. A null text is scored as an empty one."""
    scorer = Scorer(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.chances(texts), pa.float64())

    return score(text)
