"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.store import shared_folder


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node hands its larger neighbours, then its smaller ones, to the smallest of them."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    larger = both.where(F.col("other") > F.col("node")).join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    larger = larger.distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.union(least.select("high", F.col("least").alias("low"))).where(F.col("high") != F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links``, whose two columns are the ends of each link.

    ``component`` is the smallest node that a chain of links reaches. Links with a null end or two equal ends
    are left out, so a node without any other link has no row. The table of links is rewritten in rounds
    until each node points at its component's smallest; every round is stored in the shared checkpoint
    folder, and their number grows with the logarithm of the longest chain.
    """
    shared_folder(links.sparkSession)  # sets the checkpoint folder where a local session has none
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    before, now = None, state(links)
    while now != before:
        links = _stars(links).checkpoint()
        before, now = now, state(links)
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
