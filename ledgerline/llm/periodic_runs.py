"""Runs: stretches of words that repeat with a period, found with suffix trees.

A run is a stretch of words whose smallest period fits into it several times and that no neighbouring word
extends. Every run holds a Lyndon root: a stretch of one period that is the longest Lyndon word beginning at its
first word, in the order of words or in the reverse order. So each place gives two candidates, and each candidate
is extended as far as its period holds, to the right in the suffix tree of the words and to the left in that of the
reversed words. How far two places agree is the depth of their leaves' lowest common ancestor, which the trees'
tours answer in constant time.

Only repeated words need a tree. In a run of four periods or more, every three consecutive words occur at least three
times; stretches without such triples hold no run and are left out beforehand, which changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_PERIODS = 6, 4
# Texts are turned into runs this many at a time.
_BLOCK = 256


class SuffixTree:
    """The suffix tree of a sequence of numbers, for asking how far two of its places agree.

    Built from left to right by Ukkonen's method. The numbers are 0 to ``size`` - 1; an end sign that sorts
    before all of them is added.
    """

    def __init__(self, sequence: list[int], size: int):
        self.n = len(sequence)
        self._build([x + 1 for x in sequence] + [0], size + 1)
        self._tour()

    def _build(self, s: list[int], width: int) -> None:
        # Node 0 is the root. An edge belongs to the node it leads to and carries s[start:end]; leaves have no end yet.
        open_end = len(s)
        start, end, link, edges = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(s):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = i
                at = node * width + s[edge]
                child = edges.get(at)
                if child is None:
                    edges[at] = len(start)
                    start.append(i)
                    end.append(open_end)
                    link.append(0)
                    if last:
                        link[last] = node
                        last = 0
                else:
                    begin = start[child]
                    span = min(end[child], i + 1) - begin
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if s[begin + length] == symbol:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    split = len(start)
                    edges[at] = split
                    start += (begin, i)
                    end += (begin + length, open_end)
                    link += (0, 0)
                    start[child] = begin + length
                    edges[split * width + symbol] = split + 1
                    edges[split * width + s[begin + length]] = child
                    if last:
                        link[last] = split
                    last = split
                waiting -= 1
                if not node and length:
                    length -= 1
                    edge = i - waiting + 1
                elif node:
                    node = link[node]
        self._start, self._end = start, end
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        self._parents, self._children = keys[order] // width, children[order]

    def _tour(self) -> None:
        """Walk around the tree, noting each leaf's place and the shallowest node between neighbouring leaves."""
        bounds = np.searchsorted(self._parents, np.arange(len(self._start) + 1)).tolist()
        children, start, end = self._children.tolist(), self._start, self._end
        leaves, shallowest, reverse = [], [], []
        # Children in their order; the depth on the stack is that of the node left for them.
        stack, low = [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            low = min(low, above)
            first, after = bounds[node], bounds[node + 1]
            depth = above + end[node] - start[node]
            if first == after:
                leaves.append(self.n + 1 - depth)
                shallowest.append(low)
                low = depth
            else:
                stack += [(child, depth) for child in reversed(children[first:after])]
        # The other order: numbers reversed, the end sign still first.
        stack_nodes = [(0, 0)]
        while stack_nodes:
            node, above = stack_nodes.pop()
            first, after = bounds[node], bounds[node + 1]
            depth = above + end[node] - start[node]
            if first == after:
                reverse.append(self.n + 1 - depth)
                continue
            below = children[first:after]
            if start[below[0]] == self.n:  # the end sign
                below = below[1:] + below[:1]
            stack_nodes += [(child, depth) for child in below]
        self.rank = np.empty(self.n + 1, np.int64)
        self.rank[leaves] = np.arange(self.n + 1)
        self.reverse_rank = np.empty(self.n + 1, np.int64)
        self.reverse_rank[reverse] = np.arange(self.n + 1)
        # least[k][i]: the least of the 2**k depths from i on.
        self.least = [np.array(shallowest, np.int32)]
        while 2 << (len(self.least) - 1) <= self.n + 1:
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from place ``a`` on equal those from ``b`` on, for arrays of different places."""
        left, right = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((right - left + 1).astype(np.float64))[1] - 1
        out = np.empty(len(left), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][left[at]], self.least[k][right[at] - (1 << int(k)) + 1])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word beginning at each place: up to the next smaller suffix."""
    ranks = rank.tolist()
    out, open_places = np.empty(len(ranks) - 1, np.int64), []
    for place, own in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > own:
            first = open_places.pop()
            out[first] = place - first
        open_places.append(place)
    return out


def runs_in(sequence: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of numbers, by start and then period."""
    n = len(sequence)
    names, codes = np.unique(sequence, return_inverse=True)
    forward = SuffixTree(codes.tolist(), len(names))
    backward = SuffixTree(codes[::-1].tolist(), len(names))
    places = np.arange(n)
    found = []
    for rank in (forward.rank, forward.reverse_rank):
        period = lyndon_lengths(rank)
        at = places[(period * least_periods <= n) & (places + period < n)]
        period = period[at]
        right = forward.agreement(at, at + period)
        left = np.zeros(len(at), np.int64)
        inner = at > 0
        left[inner] = backward.agreement(n - at[inner], n - at[inner] - period[inner])
        found.append(np.stack([at - left, left + period + right, period], axis=1))
    rows = np.concatenate(found)
    rows = rows[rows[:, 1] >= np.maximum(least_words, least_periods * rows[:, 2])]
    return np.unique(rows, axis=0)[:, [0, 1, 2]] if len(rows) else rows


def repeated_stretches(sequence: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """The parts (start, end) of a sequence whose every three consecutive numbers occur at least three times in all."""
    if len(sequence) < least_words:
        return []
    size = int(sequence.max()) + 1
    _, pairs = np.unique(sequence[:-1] * size + sequence[1:], return_inverse=True)
    _, triples, counts = np.unique(pairs[:-1] * size + sequence[2:], return_inverse=True, return_counts=True)
    often = np.concatenate([[False], counts[triples] >= 3, [False]])
    edges = (often[1:] != often[:-1]).nonzero()[0]
    return [(a, b + 2) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b + 2 - a >= least_words]


def find_runs(words: list[str], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start and then period.

    A run has at least ``least_words`` words and ``least_periods`` periods, of which there must be four or more.
    """
    if least_periods < 4 or least_words < 6:
        raise ValueError("runs need at least four periods and six words")
    if len(words) < len(set(words)) + least_words - 1:
        return []
    numbers: dict[str, int] = {}
    sequence = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    return [
        (start + int(at), int(length), int(period))
        for start, end in repeated_stretches(sequence, least_words)
        for at, length, period in runs_in(sequence[start:end], least_words, least_periods)
    ]


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that lie in a run after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [w for w, kept in zip(words, keep.tolist()) if kept]


def periodic_runs(
    documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """Rows (``key``, n_words, runs, collapsed), one for each document.

    Words are what white space of ASCII separates, numbered from 0. ``runs`` lists each run's start, length and
    period; ``collapsed`` is the text's words joined by single spaces, without those that only repeat a run's first
    period. A null or blank text has no words, no runs and an empty ``collapsed``. Each row is treated on its own,
    repeated keys too; other columns are left out.
    """
    kind = documents.schema[key].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                block = batch.slice(at, _BLOCK)
                counts, runs, collapsed = [], [], []
                for value in block.column(1):
                    words = WORDS.findall(value.as_py() or "")
                    found = find_runs(words, least_words, least_periods)
                    counts.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    collapsed.append(" ".join(without_repeats(words, found) if found else words))
                columns = [block.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    schema = f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    found = documents.select(F.col(key).alias("id"), text).mapInArrow(find, schema)
    return found.withColumnRenamed("id", key)
