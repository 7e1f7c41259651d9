"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree searched best bin first.

The tree is fitted to a bounded sample; then every vector is put into one of its leaves. A query goes through
the tree with a priority queue of branches, nearest centre first, and so meets leaves in a good order. How many
leaves it visits is calibrated: some queries are compared with all vectors, and visits are widened until the
leaves hold ``RECALL`` of their true neighbours. The tree has about ``LEAVES`` leaves however many vectors there
are, so that a query is sent to equally many places at every size. Large leaves are cut into blocks that are
searched apart, so one very common vector does not land in one task.

Vectors that are null or zero, hold a null or a non-finite component, or differ in length from most others take
no part. Equal scores go to the smaller id; scores that agree to 12 decimals are equal.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.sources.store import new_run_folder

SAMPLE = 20_000
BRANCHES = 8
# Leaves that the tree aims at, and the least number of sampled vectors in one.
LEAVES, LEAST_SAMPLED = 64, 8
CALIBRATION_QUERIES = 200
RECALL = 0.97
# Vectors of a leaf that one task searches at a time, and queries that are scored together.
BLOCK, TOGETHER = 20_000, 200


def unit(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True) if len(rows) else rows.reshape(0, 1)


class Tree:
    """Centres of nested clusters; a leaf has a number."""

    def __init__(self, vectors: np.ndarray):
        self.leaves = 0
        self.root = self._grown(vectors, max(len(vectors) // LEAVES, LEAST_SAMPLED), np.random.default_rng(0))

    def _grown(self, vectors: np.ndarray, least: int, random: np.random.Generator):
        if len(vectors) > BRANCHES * 2 and len(vectors) > 2 * least:
            centres = vectors[random.choice(len(vectors), BRANCHES, replace=False)]
            for _ in range(10):
                own = self._nearest(vectors, centres)
                centres = np.array([vectors[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(BRANCHES)])
            own = self._nearest(vectors, centres)
            filled = [k for k in range(BRANCHES) if (own == k).any()]
            if len(filled) > 1:
                return centres[filled], [self._grown(vectors[own == k], least, random) for k in filled]
        self.leaves += 1
        return self.leaves - 1

    @staticmethod
    def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), np.int64)
        open_nodes = [(self.root, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if isinstance(node, int):
                out[rows] = node
            elif len(rows):
                own = self._nearest(vectors[rows], node[0])
                open_nodes += [(child, rows[own == k]) for k, child in enumerate(node[1])]
        return out

    def by_nearness(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue, count = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            for distance, child in zip(((node[0] - query) ** 2).sum(axis=1).tolist(), node[1]):
                count += 1
                heapq.heappush(queue, (distance, count, child))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each query; both have an id and a vector."""
    rows = rows.sort_values("id")
    ids, vectors, asked = rows["id"].to_numpy(), unit(rows["vector"]), unit(queries["vector"])
    found = []
    for at in range(0, len(queries) if len(rows) else 0, TOGETHER):
        scores = asked[at : at + TOGETHER] @ vectors.T
        for query, row in zip(queries["id"].to_numpy()[at : at + TOGETHER], scores):
            others = (ids != query).nonzero()[0]
            rounded = row[others].round(12)
            if len(others) > k:  # ties with the last one stay until the ids decide
                near = rounded >= np.partition(rounded, -k)[-k]
                others, rounded = others[near], rounded[near]
            found += [(query, ids[j], row[j]) for j in others[np.argsort(-rounded, kind="stable")[:k]]]
    return pd.DataFrame(found, columns=["query_id", "id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, ``key``, score): for each row that ``is_query`` selects, its ``k`` nearest others.

    Fewer than ``k`` come back only if there are fewer others.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "vector-search")
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    usable = vectors.where(finite & F.col(key).isNotNull()).select(F.col(key).alias("id"), parts.alias("vector"), is_query.alias("asks"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, count = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    usable = usable.where(F.size("vector") == length)
    chance = F.shiftrightunsigned(F.xxhash64("id", F.lit("sample")), 11) / F.lit(2.0**53)
    share = min(1.0, SAMPLE / max(count, 1))
    tree = Tree(unit(usable.where(chance < share).select("vector").toPandas()["vector"]))
    kind = vectors.schema[key].dataType.simpleString()
    found_kind = f"query_id {kind}, id {kind}, score double"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(leaf=tree.leaf_of(unit(rows["vector"])))

    usable.mapInPandas(place, f"id {kind}, vector array<double>, asks boolean, leaf bigint").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    sizes = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().collect()}

    # Calibration: the true neighbours of some queries, and how far down each query's order their leaves come.
    some = placed.where("asks").orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).select("id", "vector").toPandas()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield _best(some, rows, k).merge(rows[["id", "leaf"]], on="id")

    truth = _top(placed.select("id", "vector", "leaf").mapInPandas(compare, f"{found_kind}, leaf bigint"), k).toPandas()
    orders = {q: {leaf: n for n, leaf in enumerate(tree.by_nearness(v))} for q, v in zip(some["id"], unit(some["vector"]))}
    depths = sorted(orders[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"]))
    visits = depths[int(np.ceil(RECALL * len(depths))) - 1] if depths else 1

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            visited = []
            for query in unit(rows["vector"]):
                leaves, seen = [], 0
                for leaf in tree.by_nearness(query):
                    if len(leaves) >= visits and seen > k:
                        break
                    leaves.append(leaf)
                    seen += sizes.get(leaf, 0)
                visited.append(leaves)
            yield rows.assign(leaves=visited)

    asked = placed.where("asks").select("id", "vector").mapInPandas(visit, f"id {kind}, vector array<double>, leaves array<bigint>")
    asked.select("id", "vector", F.explode("leaves").alias("leaf")).write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")

    def in_blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with a block of their own in their leaf, once for every block of the other side."""
        counts = placed.groupBy("leaf").agg(F.count("*").alias("stored")).join(asked.groupBy("leaf").agg(F.count("*").alias("asked")), "leaf")
        blocks = {side: F.ceil(F.col(side) / BLOCK).cast("int") for side in ("stored", "asked")}
        cut = rows.join(counts, "leaf").withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), blocks[own]).cast("int"))
        cut = cut.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), blocks[other] - 1)))
        return cut.select("leaf", "stored_block", "asked_block", "id", "vector").groupBy("leaf", "stored_block", "asked_block")

    pairs = in_blocks(asked, "asked", "stored").cogroup(in_blocks(placed.select("leaf", "id", "vector"), "stored", "asked"))
    best = _top(pairs.applyInPandas(lambda queries, rows: _best(queries, rows, k), found_kind), k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
