"""Find benchmark passages in documents by multi-pattern search over words.

The patterns are windows of ``WINDOW`` consecutive words of the benchmark items; an item with fewer words
is one shorter pattern. The search is Wu and Manber's, with words as its letters:

- a shift table tells, from the last two words under the window, how many positions no pattern can end at;
- where it allows no shift, a bucket selected by those words and the window's first word holds the few
  patterns that may end here;
- comparing all words confirms an occurrence.

Patterns of different lengths have tables of their own, so that a short item does not shorten the shifts
of the others. Each document is searched whole, in the task that reads it: nothing is shuffled.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased. A null or
empty text has no words. Items without words are no patterns. Items that share an id count as one item.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Benchmark words whose tables are in memory at a time, about 200 bytes each. Larger benchmarks are
# searched in parts of this size, one after another, over each batch of documents.
PART_WORDS = 1_000_000

FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,item_ids:array<string>>"
_FOUND = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("item_ids", pa.list_(pa.string()))]
)
# Lower-cases A-Z and turns every other ASCII character but digits into a space.
_NORMAL = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_NORMAL).split() if text else []


class WordSearch:
    """Tables for patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], int, str | None]]] = defaultdict(list)

    def add(self, words: list[bytes], item: str | None) -> None:
        """All windows of an item, which is kept once: a pattern is a place in it."""
        for end in range(self.block, len(words) + 1):
            block = tuple(words[end - self.block : end])
            shift = max(0, self.length - end)
            self.shift[block] = min(shift, self.shift.get(block, shift))
            if shift == 0:
                start = end - self.length
                self.buckets[(words[start], *block)].append((words, start, item))

    def occurrences(self, words: list[bytes]):
        """(start, item) of every pattern in ``words``, by ascending start."""
        length, block, shift, buckets = self.length, self.block, self.shift, self.buckets
        skip, end, n = length - block + 1, length, len(words)
        while end <= n:
            last = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = shift.get(last, skip)
            if step:
                end += step
                continue
            start = end - length
            for item_words, at, item in buckets.get((words[start], *last), ()):
                if item_words[at : at + length] == words[start:end]:
                    yield start, item
            end += 1


def build_tables(items: list[tuple[str | None, bytes]], window: int) -> list[WordSearch]:
    tables: dict[int, WordSearch] = {}
    for item, text in items:
        if words := words_of(text):
            length = min(window, len(words))
            tables.setdefault(length, WordSearch(length)).add(words, item)
    return list(tables.values())


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching (first, last) word positions joined into the fewest spans."""
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _parts(benchmark: DataFrame, item_id: str, text: str) -> list[Broadcast]:
    """The benchmark in broadcast parts of at most ``PART_WORDS`` words, or one item."""
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).where(F.col(text).isNotNull())
    parts, part, size = [], [], 0
    for item, body in rows.toLocalIterator():
        n = len(words_of(bytes(body)))
        if part and size + n > PART_WORDS:
            parts.append(context.broadcast(part))
            part, size = [], 0
        part.append((item, bytes(body)))
        size += n
    return [*parts, context.broadcast(part)]


def find_benchmark_passages(
    text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> Column:
    """For each whole text, its number of words, the word spans that occur in the benchmark, and whose they are.

    Returns a struct: ``n_words``; ``spans``, disjoint and ascending, with the positions of their first and
    last words; ``item_ids``, distinct and sorted as strings.
    """
    parts = _parts(benchmark, item_id, item_text)
    kept: dict[int, list[WordSearch]] = {}

    def tables_of(k: int) -> list[WordSearch]:
        if k not in kept:
            kept.clear()
            kept[k] = build_tables(parts[k].value, window)
        return kept[k]

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        n_words = [0] * len(texts)
        spans: list[list[tuple[int, int]]] = [[] for _ in n_words]
        items: list[set[str]] = [set() for _ in n_words]
        for k in range(len(parts)):
            tables = tables_of(k)
            for row, body in enumerate(texts):
                words = words_of(body.as_py())
                n_words[row] = len(words)
                for table in tables:
                    for start, item in table.occurrences(words):
                        spans[row].append((start, start + table.length - 1))
                        if item is not None:
                            items[row].add(item)
        return pa.array([{"n_words": n, "spans": merged(s), "item_ids": sorted(i)} for n, s, i in zip(n_words, spans, items)], _FOUND)

    return search(text)


def words_in(spans: Column) -> Column:
    """The number of words that ``spans`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)


def contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, least_share: float = 0.05
) -> DataFrame:
    """``documents`` with a column ``found`` (see above), ``n_hit`` and ``contaminated``.

    ``n_hit`` counts the document's words inside any benchmark passage. A document is contaminated if that is
    at least ``least_share`` of its words, and not none.
    """
    found = documents.withColumn("found", find_benchmark_passages(F.col(text), benchmark, window=window))
    hit = found.withColumn("n_hit", words_in(F.col("found.spans")))
    return hit.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share).cast("decimal(10,6)") * F.col("found.n_words")))
