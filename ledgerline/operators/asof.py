"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import whole_seconds

# Seconds of a time block. One key's rows in one block are sorted in one task.
BLOCK_SECONDS = 3600


def latest_before(
    rows: DataFrame, events: DataFrame, by: str, time: str, tie: str, values: Sequence[str], block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """``rows`` with the ``values`` of the latest of ``events`` of the same ``by`` at or before each row's ``time``.

    Both tables have the columns ``by`` and ``time``; of events at the same time the one with the greatest ``tie``
    wins. Without such an event, or with a NULL ``by`` or ``time``, the values are NULL. No row is lost or repeated.

    Both tables are sorted together, cut into blocks of time so that a very common key is spread over many tasks. A
    block's first rows take the last event of the blocks before, of which there is one short row for each key and
    block with events.
    """
    block = F.floor(whole_seconds(F.col(time)) / F.lit(block_seconds))
    value = F.struct(*[F.col(v).alias(v) for v in values])
    dated = events.where(F.col(by).isNotNull() & F.col(time).isNotNull())
    known = dated.select(F.col(by).alias("__by"), F.col(time).alias("__time"), F.col(tie).alias("__tie"), value.alias("__value"), block.alias("__block"))
    # Rows without a key or time find nothing; a hash spreads them over blocks of their own.
    lost = F.col(by).isNull() | F.col(time).isNull()
    spread = F.when(lost, F.pmod(F.xxhash64(*rows.columns), F.lit(4096))).otherwise(block)
    asked = rows.select(F.when(~lost, F.col(by)).alias("__by"), F.col(time).alias("__time"), F.struct(*rows.columns).alias("__row"), spread.alias("__block"))

    last = known.groupBy("__by", "__block").agg(F.max_by("__value", F.struct("__time", "__tie")).alias("__last"))
    blocks = last.select("__by", "__block", "__last").unionByName(asked.select("__by", "__block").where("__by is not null").distinct(), allowMissingColumns=True)
    blocks = blocks.groupBy("__by", "__block").agg(F.first("__last", ignorenulls=True).alias("__last"))
    earlier = Window.partitionBy("__by").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("__by", "__block", F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))

    together = known.unionByName(asked, allowMissingColumns=True)
    # Events come before rows of the same time.
    order = Window.partitionBy("__by", "__block").orderBy("__time", F.col("__row").isNotNull(), "__tie")
    within = together.withColumn("__found", F.last("__value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = within.where(F.col("__row").isNotNull()).join(carried, ["__by", "__block"], "left")
    best: Column = F.coalesce("__found", "__carried")
    return found.select("__row.*", *[best[v].alias(v) for v in values])
