"""Per-user trading summaries by day, ISO week, month and over all time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.periods import GRAINS, period_id

SUMMARY_COLUMNS = [
    "user_id",
    "period_type",
    "period_id",
    "total_trades",
    "total_value_usd",
    "avg_trade_value_usd",
    "successful_trades",
]


def _summarise(rows: DataFrame, success_status: str) -> DataFrame:
    # Rows without an event time form their own groups, dropped after the aggregation by a
    # predicate that also reads an aggregate; the time parsing is then evaluated once per row.
    return (
        rows.groupBy("user_id", "period_type", "period_id", F.col("event_ts_utc").isNotNull().alias("__timed"))
        .agg(
            F.count_distinct("trade_id").alias("total_trades"),
            F.sum("trade_value_usd").alias("total_value_usd"),
            F.avg("trade_value_usd").alias("avg_trade_value_usd"),
            F.count_if(F.col("status") == F.lit(success_status)).alias("successful_trades"),
        )
        .filter(F.when(F.col("__timed"), F.col("total_trades") > 0).otherwise(F.lit(False)))
    )


def user_summary(trades: DataFrame, grain: str = "daily", success_status: str = "SUCCESS") -> DataFrame:
    """Distinct trades, total and mean USD value and success count per user and period.

    Rows without an event time are dropped, even for ``lifetime``. ``total_trades`` counts
    distinct ids while the sums include repeated rows. ``success_status`` is the status counted
    as successful; pass ``"FILLED"`` to count filled trades. The distinct count is planned by
    Spark as an aggregation on (user, period, trade) first, so one very active user is spread
    over many tasks.
    """
    rows = trades.select(
        "user_id",
        F.lit(grain).alias("period_type"),
        period_id(grain).alias("period_id"),
        "trade_id",
        "trade_value_usd",
        "status",
        "event_ts_utc",
    )
    return _summarise(rows, success_status).select(*SUMMARY_COLUMNS)


def user_summary_all_periods(
    trades: DataFrame, grains: Sequence[str] = GRAINS, success_status: str = "SUCCESS"
) -> DataFrame:
    """All summary grains in one table keyed by (user, period type, period id).

    One scan of the trades feeds every grain: each row is expanded into one row per grain before
    the aggregation, instead of scanning the facts once per grain.
    """
    periods = F.array(*[F.struct(F.lit(g).alias("t"), period_id(g).alias("i")) for g in grains])
    rows = trades.select(
        "user_id", "trade_id", "trade_value_usd", "status", "event_ts_utc", F.explode(periods).alias("p")
    ).select(
        "user_id",
        F.col("p.t").alias("period_type"),
        F.col("p.i").alias("period_id"),
        "trade_id",
        "trade_value_usd",
        "status",
        "event_ts_utc",
    )
    return _summarise(rows, success_status).select(*SUMMARY_COLUMNS)


def summaries_of_days(trades: DataFrame, repeats: DataFrame | None = None, grains: Sequence[str] = GRAINS, success_status: str = "SUCCESS") -> DataFrame:
    """The rows of :func:`user_summary_all_periods`, for trades whose repeated ids are known.

    ``repeats`` has all rows of the ids that ``trades`` holds more than once; without it every id has one row. Trades
    are added up by user and day, and a user's days, brought together once, into all longer periods.
    """
    again = [f"again_{g}" for g in grains]
    columns = ["user_id", "event_ts_utc", "trade_value_usd", "status"]
    rows = trades.select(*columns, F.lit(1).alias("trades"), *[F.lit(0).alias(a) for a in again])
    if repeats is not None:
        # A trade's rows in order of time: one in the same period as the row before it is no further trade there.
        before = F.lag("event_ts_utc").over(Window.partitionBy("trade_id", "user_id").orderBy("event_ts_utc"))
        copies = repeats.withColumn("before", before).where("before is not null")
        same = [F.when(period_id(g, "before") == period_id(g), 1).otherwise(0).alias(a) for g, a in zip(grains, again)]
        none = [F.lit(None).cast(trades.schema[c].dataType).alias(c) for c in columns[2:]]
        rows = rows.unionByName(copies.select("user_id", "event_ts_utc", *none, F.lit(0).alias("trades"), *same))
    days = rows.where("event_ts_utc is not null").groupBy("user_id", F.to_date("event_ts_utc").alias("day")).agg(
        F.sum("trades").alias("trades"),
        F.sum("trade_value_usd").alias("value"),
        F.count("trade_value_usd").alias("values"),
        F.count_if(F.col("status") == success_status).alias("successful"),
        *[F.sum(a).alias(a) for a in again],
    )
    periods = F.array(*[F.struct(F.lit(g).alias("t"), period_id(g, "day").alias("i"), (F.col("trades") - F.col(a)).alias("n")) for g, a in zip(grains, again)])
    summed = days.repartition("user_id").select("user_id", "value", "values", "successful", F.explode(periods).alias("p"))
    return summed.groupBy("user_id", F.col("p.t").alias("period_type"), F.col("p.i").alias("period_id")).agg(
        F.sum("p.n").alias("total_trades"),
        F.sum("value").alias("total_value_usd"),
        F.try_divide(F.sum("value"), F.sum("values")).alias("avg_trade_value_usd"),
        F.sum("successful").alias("successful_trades"),
    )
