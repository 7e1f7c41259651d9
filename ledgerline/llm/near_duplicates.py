"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct shingles of five words. Documents are linked if their sets' Jaccard
similarity is at least 0.75; a class is what chains of links connect.

Documents with equal sets are one node from the start, so exact copies cost nothing further. The others go
down at least ``TREES`` independent trees. At every level a document follows one selected token: the smallest of its
shingles under a hash that belongs to the tree and level. Two documents stay together with a probability equal
to their similarity. A node of few documents is a cell, to be compared exhaustively; a larger one branches
again. After d levels a tree has kept a pair of threshold similarity together with a probability of 0.75^d, so the
deeper a document went, the more trees it needs: documents go down ``TREES`` new trees, with hashes of their own,
until (1 - 0.75^d)^trees is at most ``MOST_MISSED``, where d is the deepest that they went in any tree. That bounds
the share of such pairs that never meet, whatever the size of the nodes. In a larger
node every document is paired with the first one, and a node of nothing but its near copies is done with that.
What is still large after the last level is compared in blocks, so that no document or partner is left out.

Cells are compared twice. First, estimates from the minwise tokens give just enough of a cell's most similar
pairs to connect its documents; those are confirmed on the full sets and their classes found. Then the
documents that may still be linked across classes are compared with each other on their full sets. So a group of
n near copies costs about n confirmations, not n squared, and loses no link that would join two classes.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text of fewer than five
words has one shingle, all of them. A null or blank text has an empty set and is linked with nothing. Rows
that share a key count as one document when links are followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.sources.store import new_run_folder

SHINGLE = 5
LINKED = 0.75
TREES = 12
LEVELS = 8
MOST_MISSED = 1e-4
# Documents of a node that one task compares with each other.
SMALL_NODE = 2000
# Most bytes of document keys that are sent to every task.
BROADCAST_BYTES = 32 << 20
# Estimated similarities from which a pair may be linked, and from which it is sure to be.
POSSIBLE, SURE = 0.55, 0.92

# Texts whose sets are in memory together.
_TOGETHER = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _factors(group: int) -> np.ndarray:
    """The hashes of a group of ``TREES`` trees."""
    return np.random.default_rng(1 + group).integers(0, 2**63, TREES * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_FACTORS = _factors(0)


def shingles(text: bytes | None) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    mixed = hashes[:n].copy()
    for k in range(1, SHINGLE):
        mixed = mixed * _ODD + hashes[k : k + n]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _ODD)


def minwise_tokens(hashes: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """The smallest shingle under each tree's and level's hash, in 32 bits."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[at : at + 4096, None] * factors).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as the sets of many long texts would take much memory."""
    for batch in batches:
        for at in range(0, len(batch), _TOGETHER):
            yield batch.slice(at, _TOGETHER)


def _signed(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Size, fingerprint and minwise tokens of every document's set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sets = [shingles(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column(0),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "same": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    "tokens": pa.array([minwise_tokens(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                }
            )

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(key, F.col(text).cast("binary"))
    return rows.mapInArrow(sign, f"doc {kind}, n_shingles bigint, same binary, tokens binary")


def _token(tree: Column, level: int) -> Column:
    return F.substring(F.col("tokens"), (tree * LEVELS + level) * 4 + 1, F.lit(4))


def spanning_pairs(tokens: np.ndarray) -> Iterator[tuple[int, int]]:
    """The most similar pairs that connect all rows whose estimated similarities allow it."""
    best, source = np.zeros(len(tokens)), np.zeros(len(tokens), int)
    left = np.ones(len(tokens), bool)
    row = 0
    for _ in range(len(tokens) - 1):
        left[row] = False
        alike = (tokens == tokens[row]).mean(axis=1)
        nearer = alike > best
        best[nearer], source[nearer] = alike[nearer], row
        row = int(np.where(left, best, -1).argmax())
        if best[row] >= POSSIBLE:
            yield int(source[row]), row


def contested(tokens: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The rows that may be linked with a row of another group."""
    found = np.zeros(len(tokens), bool)
    for row in range(len(tokens) - 1):
        others = (groups[row + 1 :] != groups[row]).nonzero()[0] + row + 1
        possible = others[(tokens[others] == tokens[row]).mean(axis=1) >= POSSIBLE]
        found[possible] = True
        found[row] |= len(possible) > 0
    return found.nonzero()[0]


def links_across(groups: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Links between sets of different groups, enough to join every two groups that any link joins.

    ``hashes`` holds all sets one after another, ``sizes`` their sizes.
    """
    groups = groups.copy()
    ids = np.unique(hashes, return_inverse=True)[1]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    own = np.zeros(len(ids), bool)
    for row in range(len(sizes) - 1):
        mine = ids[starts[row] : ends[row]]
        own[mine] = True
        shared = np.add.reduceat(own[ids], starts, dtype=np.int64)
        own[mine] = False
        linked = shared >= threshold * (sizes + sizes[row] - shared) - 1e-9
        for other in (linked[row + 1 :].nonzero()[0] + row + 1).tolist():
            if groups[other] != groups[row]:
                groups[groups == groups[other]] = groups[row]
                yield row, other


def _grouped(cells: DataFrame, values: DataFrame) -> DataFrame:
    """One row per cell with its documents, their components and what ``values`` has of them, by document."""
    members = cells.join(values, "doc")
    return members.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct(*members.drop("cell").columns))).alias("docs"))


def _numbers(components: pa.Array) -> np.ndarray:
    return components.dictionary_encode().indices.to_numpy(zero_copy_only=False)


def _tokens_of(node: pa.StructArray) -> np.ndarray:
    return np.frombuffer(b"".join(node.field("tokens").to_pylist()), "<u4").reshape(len(node), -1)


def _connecting_pairs(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that would connect each cell's documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.column(0):
                docs = node.values.field("doc")
                pairs = np.array([sorted(p) for p in spanning_pairs(_tokens_of(node.values))], int).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(pairs[:, 0])), docs.take(pa.array(pairs[:, 1]))], ["a", "b"])

    kind = sets.schema["doc"].dataType.simpleString()
    return _grouped(cells, sets.select("doc", "tokens")).select("docs").mapInArrow(compare, f"a {kind}, b {kind}")


def _contested_cells(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """What of cells (cell, doc, component) may still be linked across components."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, node in zip(batch.column(0), batch.column(1)):
                left = pa.array(contested(_tokens_of(node.values), _numbers(node.values.field("component"))))
                docs, components = (node.values.field(name).take(left) for name in ("doc", "component"))
                yield pa.RecordBatch.from_arrays([pa.repeat(cell, len(left)), docs, components], ["cell", "doc", "component"])

    kind = sets.schema["doc"].dataType.simpleString()
    nodes = _grouped(cells, sets.select("doc", "tokens"))
    return nodes.mapInArrow(compare, f"cell bigint, doc {kind}, component {kind}")


def _branched(sets: DataFrame, group: int, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a group of trees makes of ``sets``.

    Returns cells (cell, doc) of documents to compare with each other, pairs of large nodes' documents with their
    first, and (doc, depth) of documents that were in large nodes: the most tokens they followed in a tree.
    """
    spark = sets.sparkSession
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    nodes = sets.select("doc", "tokens", trees.alias("tree")).select("doc", "tree", F.xxhash64(F.lit(group), "tree", _token(F.col("tree"), 0)).alias("node"))
    deeper = [sets.select("doc", F.lit(0).alias("depth")).limit(0)]
    cells, firsts = [], [sets.select(F.col("doc").alias("a"), F.col("doc").alias("b")).limit(0)]
    for level in range(LEVELS):
        last = level == LEVELS - 1
        shared = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1")
        nodes.join(shared, "node").write.parquet(f"{folder}/nodes-{level}")
        placed = spark.read.parquet(f"{folder}/nodes-{level}")
        # A node beyond the size of a cell, after the last level, is cut into blocks: a cell for every two of them.
        blocks = F.ceil(F.col("n") / SMALL_NODE).cast("int")
        own = F.pmod(F.xxhash64("doc"), blocks).cast("int")
        cut = (placed if last else placed.where(F.col("n") <= SMALL_NODE)).select(
            "doc", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
        )
        cells.append(cut.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "doc"))
        large = placed.where(F.col("n") > SMALL_NODE)
        if last or large.isEmpty():
            break
        # Pair every document with its node's first; go on with nodes that hold anything but its near copies.
        sets.join(large.select("doc").distinct(), "doc", "left_semi").write.parquet(f"{folder}/sets-{level}")
        sets = spark.read.parquet(f"{folder}/sets-{level}")  # few from here on
        models = large.select("node", "first").distinct().join(sets.select(F.col("doc").alias("first"), F.col("tokens").alias("model")), "first")
        beside = large.join(sets.select("doc", "tokens"), "doc").join(models.drop("first"), "node")
        same = [(F.substring("tokens", 4 * k + 1, 4) == F.substring("model", 4 * k + 1, 4)).cast("int") for k in range(TREES * LEVELS)]
        beside.withColumn("alike", sum(same) / len(same)).drop("model").write.parquet(f"{folder}/large-{level}")
        beside = spark.read.parquet(f"{folder}/large-{level}")
        firsts.append(beside.where((F.col("alike") >= POSSIBLE) & (F.col("doc") != F.col("first"))).select(F.col("first").alias("a"), F.col("doc").alias("b")))
        mixed = beside.groupBy("node").agg(F.min("alike").alias("least")).where(F.col("least") < SURE).select("node")
        nodes = beside.join(mixed, "node").select("doc", "tree", F.xxhash64("node", _token(F.col("tree"), level + 1)).alias("node"))
        deeper.append(nodes.select("doc", F.lit(level + 2).alias("depth")))
    return reduce(DataFrame.union, cells), reduce(DataFrame.union, firsts), reduce(DataFrame.union, deeper)


def _candidates(sets: DataFrame, documents: DataFrame, key: str, text: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Cells (cell, doc) and pairs with firsts of as many trees as every document needs."""
    spark = sets.sparkSession
    cells, firsts, deeper = _branched(sets, 0, f"{folder}/trees-0")
    cells, firsts, group = [cells], [firsts], 0
    while True:
        group += 1
        enough = [d for d in range(1, LEVELS + 1) if group * TREES * log1p(-(LINKED**d)) <= log(MOST_MISSED)]
        depths = deeper.groupBy("doc").agg(F.max("depth").alias("depth"))
        depths.where(F.col("depth") > max(enough, default=0)).write.parquet(f"{folder}/open-{group}")
        left = spark.read.parquet(f"{folder}/open-{group}")
        if left.isEmpty():
            break
        _new_tokens(documents, left, group, key, text).write.parquet(f"{folder}/tokens-{group}")
        more_cells, more_firsts, deeper = _branched(spark.read.parquet(f"{folder}/tokens-{group}"), group, f"{folder}/trees-{group}")
        cells.append(more_cells)
        firsts.append(more_firsts)
        deeper = left.union(deeper)
    # Copies meet in most trees: equal cells are compared once.
    members = reduce(DataFrame.union, cells).groupBy("cell").agg(F.array_sort(F.collect_set("doc")).alias("docs")).where(F.size("docs") > 1)
    unique = members.select("docs").distinct().select(F.xxhash64("docs").alias("cell"), F.explode("docs").alias("doc"))
    return unique, reduce(DataFrame.union, firsts)


def _texts_of(documents: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """The texts (doc, text) of the documents in ``wanted``."""
    texts = documents.select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("text"))
    keys = wanted.select("doc").distinct()
    size = keys.agg(F.sum(F.octet_length(F.col("doc").cast("string")) + 16)).first()[0] or 0
    if size <= BROADCAST_BYTES:  # texts then stay where they are read; otherwise they are shuffled
        keys = F.broadcast(keys)
    return texts.join(keys, "doc", "left_semi")


def _full_sets(documents: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """The full sets (doc, hashes) of the documents in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            found = [shingles(t.as_py()).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc", "hashes"])

    kind = documents.schema[key].dataType.simpleString()
    return _texts_of(documents, wanted, key, text).mapInArrow(sets, f"doc {kind}, hashes array<bigint>")


def _new_tokens(documents: DataFrame, wanted: DataFrame, group: int, key: str, text: str) -> DataFrame:
    """(doc, tokens) of the documents in ``wanted`` under the hashes of another group of trees."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _factors(group)
        for batch in _few(batches):
            tokens = [minwise_tokens(shingles(t.as_py()), factors).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["doc", "tokens"])

    kind = documents.schema[key].dataType.simpleString()
    return _texts_of(documents, wanted, key, text).mapInArrow(sign, f"doc {kind}, tokens binary")


def _confirmed(pairs: DataFrame, documents: DataFrame, key: str, text: str, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    ends = pairs.select(F.col("a").alias("doc")).union(pairs.select("b"))
    full = _full_sets(documents, ends, key, text)
    both = pairs.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
    both = both.withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return both.where(F.col("shared") >= F.lit(threshold).cast("decimal(10,6)") * union).select("a", "b")


def _links_across(cells: DataFrame, documents: DataFrame, key: str, text: str, threshold: float) -> DataFrame:
    """Links (a, b) between documents of different components within cells (cell, doc, component)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.column(0):
                docs, sets = node.values.field("doc"), node.values.field("hashes")
                sizes = sets.value_lengths().to_numpy().astype(np.int64)
                found = links_across(_numbers(node.values.field("component")), sets.flatten().to_numpy(), sizes, threshold)
                pairs = np.array(list(found), int).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(pairs[:, 0])), docs.take(pa.array(pairs[:, 1]))], ["a", "b"])

    kind = documents.schema[key].dataType.simpleString()
    nodes = _grouped(cells, _full_sets(documents, cells, key, text))
    return nodes.select("docs").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = LINKED) -> DataFrame:
    """One row (key, n_shingles, component_id, kept) per document.

    ``component_id`` is the smallest key of the document's class, and ``kept`` marks the row that has it.
    Intermediate tables go to the session's shared folder.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(_signed(documents, key, text), "signed")
    sets = signed.where("n_shingles > 0").groupBy("same").agg(F.min("doc").alias("doc"), F.first("tokens").alias("tokens"))
    sets = stored(sets, "sets")
    cells, firsts = _candidates(sets, documents, key, text, folder)
    cells = stored(cells, "cells")
    pairs = stored(_connecting_pairs(cells, sets).union(firsts).distinct(), "pairs")
    connecting = stored(_confirmed(pairs, documents, key, text, threshold), "connecting")
    known = connected_components(connecting).withColumnRenamed("node", "doc")
    placed = cells.join(known, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = placed.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    contested_cells = stored(_contested_cells(placed.join(mixed.select("cell"), "cell"), sets), "contested")
    joining = _links_across(contested_cells, documents, key, text, threshold)
    classes = connected_components(known.union(joining))
    by_set = sets.select("same", "doc").join(classes.withColumnRenamed("node", "doc"), "doc", "left")
    by_set = by_set.select("same", F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc")
    return signed.join(by_set, "same", "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"), (F.col("doc") == component).alias("kept")
    )
