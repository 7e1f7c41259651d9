"""Data-quality checks on the facts, reported as (snapshot_date, check_name, cnt) rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import run_time, timestamp_literal
from ledgerline.operators.accounts import succeeded
from ledgerline.operators.quantiles import approx_quantile, discrete_quantile

CHECK_NAMES = ("duplicate_trades", "failed_trades", "high_value_trades", "high_p2p_transfers")


def _report(df: DataFrame, date_col, check: str, cnt_col) -> DataFrame:
    return df.select(date_col.alias("snapshot_date"), F.lit(check).alias("check_name"), cnt_col.cast("long").alias("cnt"))


def duplicate_trades(trades: DataFrame, mode: str = "surplus") -> DataFrame:
    """Repeated trade rows per day, on facts before any deduplication.

    ``surplus``: each id with n > 1 rows adds n - 1 to the UTC date of its earliest event (a
    NULL date when all its times are NULL). ``literal``: all rows on each day holding more than
    one row.
    """
    if mode == "surplus":
        per_id = (
            trades.groupBy("trade_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts_utc").alias("first_ts"))
            .filter(F.col("n") > 1)
        )
        daily = per_id.groupBy(F.to_date("first_ts").alias("d")).agg(F.sum(F.col("n") - 1).alias("c"))
    elif mode == "literal":
        daily = (
            trades.groupBy(F.to_date("event_ts_utc").alias("d"))
            .agg(F.count(F.lit(1)).alias("c"))
            .filter(F.col("c") > 1)
        )
    else:
        raise ValueError(f"unknown mode {mode!r}; expected 'surplus' or 'literal'")
    return _report(daily, F.col("d"), "duplicate_trades", F.col("c"))


def failed_trades(trades: DataFrame) -> DataFrame:
    """Trades per UTC day whose status is NULL or not 'filled' in any case; a NULL day included."""
    failed = trades.filter(F.col("status").isNull() | (F.lower("status") != "filled"))
    daily = failed.groupBy(F.to_date("event_ts_utc").alias("d")).agg(F.count(F.lit(1)).alias("c"))
    return _report(daily, F.col("d"), "failed_trades", F.col("c"))


def _recent(df: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    since = timestamp_literal(as_of - dt.timedelta(days=days))
    return df.filter(F.col("event_ts_utc") >= since)


def _thresholds(values: DataFrame, value: str, groups: list[str], q: float, exact: bool, accuracy: int) -> DataFrame:
    if exact:
        return discrete_quantile(values, value, groups, q=q, accuracy=accuracy)
    return approx_quantile(values, value, groups, q=q, accuracy=accuracy)


def _token_thresholds(p2p: DataFrame, as_of: dt.datetime, days: int, q: float, exact: bool, accuracy: int) -> DataFrame:
    recent = _recent(p2p.filter(F.col("token_id").isNotNull()), as_of, days).select("token_id", "amount")
    return _thresholds(recent, "amount", ["token_id"], q, exact, accuracy)


def high_values(trades: DataFrame, as_of: dt.datetime, days: int = 30, q: float = 0.999, exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """The trades of any time whose value exceeds the q-quantile of values in the last ``days``."""
    recent = _recent(trades, as_of, days).select("trade_value_usd")
    threshold = _thresholds(recent, "trade_value_usd", [], q, exact, accuracy).agg(F.max("threshold")).scalar()
    return trades.where(F.col("trade_value_usd") > threshold)


def high_transfers(p2p: DataFrame, as_of: dt.datetime, days: int = 30, q: float = 0.999, exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """The transfers of any time whose amount exceeds their token's q-quantile of the last ``days``."""
    return p2p.join(_token_thresholds(p2p, as_of, days, q, exact, accuracy), "token_id").where(F.col("amount") > F.col("threshold"))


def high_value_trades(
    trades: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    q: float = 0.999,
    exact: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Trades of any time whose value exceeds the q-quantile of values in the last ``days``.

    The threshold comes from events at or after ``as_of - days``; every fact row is compared
    with strict ``>``. One row dated ``as_of``, with 0 when there is no recent value. The
    threshold is a one-row scalar subquery, so the count is a plain filtered aggregation.
    """
    counted = high_values(trades, as_of, days, q, exact, accuracy).agg(F.count("*").alias("c"))
    return _report(counted, F.lit(as_of.date()), "high_value_trades", F.col("c"))


def high_p2p_transfers(
    p2p: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    q: float = 0.999,
    exact: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Transfers of any time whose amount exceeds their token's recent q-quantile.

    Thresholds are computed per token from the last ``days``; tokens without recent transfers and
    NULL tokens are never flagged. The transfers are first counted per token and amount, so a token
    holding most transfers brings only its distinct amounts to the join. One row dated ``as_of``.
    """
    thresholds = _token_thresholds(p2p, as_of, days, q, exact, accuracy)
    amounts = p2p.groupBy("token_id", "amount").agg(F.count(F.lit(1)).alias("n"))
    flagged = amounts.join(thresholds, on="token_id", how="inner").filter(F.col("amount") > F.col("threshold"))
    counted = flagged.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("c"))
    return _report(counted, F.lit(as_of.date()), "high_p2p_transfers", F.col("c"))


def data_quality_report(
    trades: DataFrame,
    p2p: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    q: float = 0.999,
    exact: bool = False,
    duplicate_mode: str = "surplus",
    loaded_at: dt.datetime | None = None,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """The four checks in one long table, summed per (snapshot_date, check_name).

    Where all rows of repeated trade ids are known already, ``repeats`` has them and surplus rows are counted there.
    """
    loaded = timestamp_literal(loaded_at or run_time())
    parts = (
        duplicate_trades(trades if repeats is None or duplicate_mode != "surplus" else repeats, duplicate_mode)
        .unionByName(failed_trades(trades))
        .unionByName(high_value_trades(trades, as_of, days, q, exact))
        .unionByName(high_p2p_transfers(p2p, as_of, days, q, exact))
    )
    return (
        parts.groupBy("snapshot_date", "check_name")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
        .withColumn("loaded_at", loaded)
    )


def transfer_quality_report(p2p: DataFrame) -> DataFrame:
    """Daily counts of surplus rows of repeated transfer ids, and of transfers that did not succeed.

    Surplus rows count on the earliest date of their id. ``p2p`` still holds repeats.
    """
    copies = p2p.groupBy("transfer_id").agg((F.count("*") - 1).alias("surplus"), F.to_date(F.min("event_ts_utc")).alias("date"))
    duplicates = copies.where("surplus > 0").groupBy("date").agg(F.sum("surplus").alias("cnt"))
    failed = p2p.where(~F.coalesce(succeeded(), F.lit(False))).groupBy(F.to_date("event_ts_utc").alias("date")).agg(F.count("*").alias("cnt"))
    return _report(duplicates, F.col("date"), "duplicate_transfers", F.col("cnt")).unionByName(_report(failed, F.col("date"), "failed_transfers", F.col("cnt")))
