"""Merging and comparing tables that are mostly alike."""

from pyspark.sql import functions as F

from ledgerline.operators.comparison import table_drift
from ledgerline.sources import incremental


def test_merge_of_few_rows_leaves_most_of_the_table_where_it_is(spark, monkeypatch):
    joined, join = [], incremental.unmatched
    monkeypatch.setattr(incremental, "unmatched", lambda target, source, keys: joined.append(target.count()) or join(target, source, keys))
    target = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("T"), "id")).alias("k"), F.col("id").alias("v"))
    source = target.where("v % 100 = 0").unionByName(spark.createDataFrame([("new", 1)], target.schema))
    kept = incremental.unmatched_by_few(target, source, "k", source.count())
    assert sorted(r["v"] for r in kept.collect()) == [v for v in range(20_000) if v % 100]
    assert 200 <= joined[0] < 1_000


def test_drift_finds_every_difference_between_large_tables(spark):
    stored = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), (F.col("id") / 7).alias("x"), F.lit(None).cast("double").alias("y"))
    rebuilt = stored.where("k is null or k > 3").select(
        # Swapped with NULL, one value is another; a little rounding is none.
        "k",
        F.when(F.col("k") == 10, None).when(F.col("k") == 11, F.col("x") * (1 + 1e-9)).otherwise(F.col("x")).alias("x"),
        F.when(F.col("k") == 10, F.col("x")).alias("y"),
    ).unionByName(spark.createDataFrame([(-5, 1.0, 1.0)], stored.schema))
    assert tuple(table_drift(stored, rebuilt, ["k"]).first()) == (50_000, 49_998, 1, 3, 1)
    assert tuple(table_drift(stored, stored, ["k"]).first()) == (50_000, 50_000, 0, 0, 0)
    assert tuple(table_drift(stored.limit(0), stored.limit(0), ["k"]).first()) == (0, 0, 0, 0, 0)
