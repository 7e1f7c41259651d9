"""Token concentration: USD volume and market share of each token per period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import run_time, timestamp_literal
from ledgerline.operators.periods import period_key


def token_concentration(trades: DataFrame, grain: str = "daily", loaded_at: dt.datetime | None = None) -> DataFrame:
    """Volume and market share per token and period (``daily``, ``weekly`` ISO or ``monthly``).

    Every status and repeated row counts; rows without a value or time are dropped. A NULL token
    is its own group. The share is the token's volume over the period's total, NULL when that
    total is zero. Plan: a partial/final aggregation by (period, token), then a window total over
    the aggregated rows only, so raw rows are shuffled once and a dominant token is combined on
    the map side. Groups without a time or without any value are dropped after the aggregation,
    in one predicate that also reads an aggregate, so the time and value parsing of raw text is
    evaluated once per row rather than again in a pushed-down filter.
    """
    name, period = period_key(grain)
    loaded = timestamp_literal(loaded_at or run_time())
    volumes = (
        trades.groupBy(period.alias(name), F.col("token_id"))
        .agg(F.sum("trade_value_usd").alias("total_volume_usd"), F.count("trade_value_usd").alias("__values"))
        .filter(F.when(F.col(name).isNotNull(), F.col("__values") > 0).otherwise(F.lit(False)))
    )
    market = F.sum("total_volume_usd").over(Window.partitionBy(name))
    return volumes.select(
        name,
        "token_id",
        "total_volume_usd",
        F.when(market != 0, F.col("total_volume_usd") / market).alias("market_share"),
        loaded.alias("loaded_at_utc"),
    )


def token_concentration_all_grains(
    trades: DataFrame, grains: tuple[str, ...] = ("daily", "weekly", "monthly"), loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Every concentration grain from one scan: ``grain``, ``period`` (text id), token, volume, share.

    Volumes are added up by day first, and the days into longer periods, so the facts are read
    once for all grains; :func:`split_grain` turns the result back into one mart per grain.
    """
    loaded = timestamp_literal(loaded_at or run_time())
    periods = F.array(*[F.struct(F.lit(g).alias("g"), period_key(g, "day")[1].cast("string").alias("p")) for g in grains])
    days = trades.groupBy("token_id", F.to_date("event_ts_utc").alias("day")).agg(F.sum("trade_value_usd").alias("volume"), F.count("trade_value_usd").alias("values"))
    volumes = (
        days.select("token_id", "volume", "values", F.explode(periods).alias("x"))
        .groupBy(F.col("x.g").alias("grain"), F.col("x.p").alias("period"), "token_id")
        .agg(F.sum("volume").alias("total_volume_usd"), F.sum("values").alias("__values"))
        .filter(F.when(F.col("period").isNotNull(), F.col("__values") > 0).otherwise(F.lit(False)))
    )
    market = F.sum("total_volume_usd").over(Window.partitionBy("grain", "period"))
    return volumes.select(
        "grain",
        "period",
        "token_id",
        "total_volume_usd",
        F.when(market != 0, F.col("total_volume_usd") / market).alias("market_share"),
        loaded.alias("loaded_at_utc"),
    )


def split_grain(all_grains: DataFrame, grain: str) -> DataFrame:
    """The mart of one grain from :func:`token_concentration_all_grains`, with its own period column."""
    name, _ = period_key(grain)
    period = F.col("period").cast("date") if grain == "daily" else F.col("period")
    return all_grains.filter(F.col("grain") == grain).select(
        period.alias(name), "token_id", "total_volume_usd", "market_share", "loaded_at_utc"
    )


def concentration_index(shares: DataFrame, period: str = "date") -> DataFrame:
    """Per period with non-zero volume: traded token count, leading share and Herfindahl index.

    ``shares`` is a concentration mart and ``period`` its period column (``date``, ``week_id`` or
    ``month_id``). A NULL token counts as one token; periods whose total is zero are left out.
    """
    return (
        shares.filter(F.col("market_share").isNotNull())
        .groupBy(period)
        .agg(
            F.count(F.lit(1)).alias("token_count"),
            F.max("market_share").alias("top_share"),
            F.sum(F.col("market_share") * F.col("market_share")).alias("hhi"),
        )
    )
