"""Exact discrete quantiles per group without gathering a group's values in one task.

The q-quantile of n values is the smallest value v with at least q·n values at most v, i.e. the
k-th smallest value for k = ceil(q·n). It is found by narrowing a value band that is known to
contain the k-th value:

1. Split points from ``percentile_approx`` around q, then an exact histogram of the values
   against them, give a band holding the target and the exact count of values below it.
2. While a band still holds more than ``max_exact_rows`` values, new split points are taken
   inside the band and the histogram is repeated on the band's rows alone. A band of one
   repeated value is final whatever its size.
3. The remaining few values per group are ranked exactly.

Every pass is a distributed aggregation; only one small row per group (the band) travels
between passes, and the driver only learns whether any band is still too wide. Because band choices are verified by exact counts, the result is exact even
though the split points are approximate.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import shared_folder


def _choose_bucket(hist: DataFrame, state: DataFrame, groups: list[str]) -> DataFrame:
    """Pick, per group, the histogram bucket holding rank k; returns the narrowed state."""
    w = Window.partitionBy(*groups).orderBy("b")
    ranked = hist.join(state.select(*groups, "k", "below"), on=groups, how="inner").withColumn(
        "upto", F.col("below") + F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    chosen = ranked.filter((F.col("upto") - F.col("c") < F.col("k")) & (F.col("k") <= F.col("upto")))
    return chosen.select(
        *groups,
        "k",
        (F.col("upto") - F.col("c")).alias("below"),
        F.col("c").alias("inside"),
        F.col("mn").alias("lo"),
        F.col("mx").alias("hi"),
    )


def discrete_quantile(
    values: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    q: float = 0.999,
    accuracy: int = 10_000,
    grid: int = 32,
    max_exact_rows: int = 100_000,
) -> DataFrame:
    """Per group, the smallest value with at least ``q`` of the group's values at or below it.

    Returns ``groups`` plus ``threshold``; groups without values are absent. NULL values are
    ignored. Agrees with SQL ``percentile_disc(q)``.
    """
    groups = list(groups)
    whole = not groups
    if whole:
        values, groups = values.withColumn("__all", F.lit(0)), ["__all"]
    frac = Fraction(str(q)).limit_denominator(10**9)
    vals = values.select(*groups, F.col(value).alias("v")).filter(F.col("v").isNotNull())
    eps = 3.0 / accuracy
    splits0 = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, float(frac) - eps), min(1.0, float(frac) + eps)], accuracy).alias("s"),
    )
    start = splits0.select(
        *groups,
        ((F.col("n") * frac.numerator + (frac.denominator - 1)) / frac.denominator).cast("long").alias("k"),
        F.lit(0).cast("long").alias("below"),
        "s",
    )
    start = start.withColumn("k", F.greatest(F.col("k"), F.lit(1))).cache()

    def histogram(rows: DataFrame, splits: DataFrame) -> DataFrame:
        cuts = splits.select(*groups, "s")
        joined = rows.join(cuts, on=groups, how="inner")
        # A split's own value has a bucket to itself, so every round narrows every open band.
        below = 2 * F.size(F.filter("s", lambda x: x < F.col("v")))
        return joined.groupBy(*groups, (below + F.exists("s", lambda x: x == F.col("v")).cast("int")).alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx")
        )

    def band_rows(rows: DataFrame, state: DataFrame) -> DataFrame:
        band = state.select(*groups, "lo", "hi")
        joined = rows.join(band, on=groups, how="inner")
        return joined.filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))).select(*groups, "v")

    # The values are read by every pass and the band state is one row per group, so both are
    # cached; a lost executor recomputes its blocks from the plan.
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    state = _choose_bucket(histogram(vals, start), start, groups).cache()
    cached = [vals, start, state]
    rows = band_rows(vals, state)
    while True:
        open_groups = state.filter((F.col("inside") > max_exact_rows) & (F.col("lo") < F.col("hi")))
        if open_groups.isEmpty():
            break
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(rows)
        open_rows = band_rows(rows, open_groups)
        cuts = open_rows.groupBy(*groups).agg(
            F.percentile_approx("v", [j / grid for j in range(1, grid)], accuracy).alias("s")
        ).cache()
        narrowed = _choose_bucket(histogram(open_rows, cuts), open_groups, groups)
        done = state.join(open_groups.select(*groups), on=groups, how="left_anti")
        # The new state reads the old one twice; a checkpoint in the shared folder keeps the
        # plan from doubling with every round.
        shared_folder(state.sparkSession)
        state = done.unionByName(narrowed).checkpoint()
        cached.append(cuts)
        rows = band_rows(rows, state)

    # A band of one distinct value is its answer; only the others are ranked, each holding at
    # most max_exact_rows values.
    single = state.filter(F.col("lo") == F.col("hi")).select(*groups, F.col("lo").alias("threshold"))
    ranged = state.filter(F.col("lo") < F.col("hi")).select(*groups, "k", "below")
    rest = rows.join(ranged, on=groups, how="inner")
    w = Window.partitionBy(*groups).orderBy("v")
    ranked = (
        rest.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == F.col("k") - F.col("below"))
        .select(*groups, F.col("v").alias("threshold"))
    )
    # The answer is one row per group: materialise it, then release the passes' caches.
    result = single.unionByName(ranked).cache()
    result.count()
    for df in cached:
        df.unpersist()
    return result.drop("__all") if whole else result


def approx_quantile(
    values: DataFrame, value: str, groups: Sequence[str] = (), q: float = 0.999, accuracy: int = 10_000
) -> DataFrame:
    """Per group, an approximate q-quantile with rank error at most n/accuracy (Greenwald-Khanna)."""
    groups = list(groups)
    return (
        values.filter(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.percentile_approx(value, q, accuracy).alias("threshold"))
    )
