"""Fact tables: typed trade and transfer events, one row per staged row with an id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import parse_decimal
from ledgerline.functions.times import run_time, timestamp_literal, to_utc_timestamp_ntz
from ledgerline.sources.incremental import latest_per_key

# The latest version of a row has the greatest of these.
TRADE_VERSION = ["trade_updated_ts_utc", "status"]
TRANSFER_VERSION = ["updated_at_utc", "status"]

# Jakarta time, for every date: UTC and so many hours.
JAKARTA_HOURS = 7

FACT_TRADES_COLUMNS = [
    "trade_id",
    "user_id",
    "token_id",
    "side",
    "price_usd",
    "quantity",
    "trade_value_usd",
    "status",
    "event_ts_utc",
    "trade_updated_ts_utc",
    "event_dt_jkt",
    "updated_dt_jkt",
    "loaded_at_utc",
]

FACT_P2P_COLUMNS = [
    "transfer_id",
    "sender_id",
    "receiver_id",
    "token_id",
    "amount",
    "status",
    "event_ts_utc",
    "updated_at_utc",
    "event_dt_jkt",
    "updated_dt_jkt",
    "loaded_at_utc",
]


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone") or "UTC"


def _load_time(df: DataFrame, loaded_at: dt.datetime | Column | None) -> Column:
    if isinstance(loaded_at, Column):
        return loaded_at
    return timestamp_literal(loaded_at or run_time())


def batch_time(df: DataFrame) -> Column:
    """UTC time at which each micro-batch (or batch query) runs, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit(_session_tz(df)), F.lit("UTC"), F.localtimestamp())


def fact_trades(stg: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Typed trades from staged trades.

    Only a NULL ``trade_id`` drops a row; repeats stay. Unparsable numbers become NULL, value is
    price times quantity with no sign from the side, times are parsed to UTC and also given as
    Jakarta time. ``loaded_at`` (a time or a column) defaults to the time the plan
    is built.
    """
    loaded = _load_time(stg, loaded_at)
    session_tz = _session_tz(stg)
    created = to_utc_timestamp_ntz("trade_created_time_raw", stg.schema["trade_created_time_raw"].dataType, session_tz)
    updated = to_utc_timestamp_ntz("trade_updated_time_raw", stg.schema["trade_updated_time_raw"].dataType, session_tz)
    typed = stg.filter(F.col("trade_id").isNotNull()).select(
        "trade_id",
        "user_id",
        "token_id",
        "side",
        parse_decimal("price_usd_raw").alias("price_usd"),
        parse_decimal("quantity_raw").alias("quantity"),
        "status",
        created.alias("event_ts_utc"),
        updated.alias("trade_updated_ts_utc"),
    )
    return typed.select(
        "trade_id",
        "user_id",
        "token_id",
        "side",
        "price_usd",
        "quantity",
        (F.col("price_usd") * F.col("quantity")).alias("trade_value_usd"),
        "status",
        "event_ts_utc",
        "trade_updated_ts_utc",
        F.timestamp_add("HOUR", F.lit(JAKARTA_HOURS), F.col("event_ts_utc")).alias("event_dt_jkt"),
        F.timestamp_add("HOUR", F.lit(JAKARTA_HOURS), F.col("trade_updated_ts_utc")).alias("updated_dt_jkt"),
        loaded.alias("loaded_at_utc"),
    )


def fact_p2p(stg: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Typed transfers from staged transfers.

    Only a NULL ``transfer_id`` drops a row. The amount stays in token units. Exactly
    ``SUCCESS`` or ``success`` becomes ``SUCCESS``; every other status is kept as delivered.
    """
    loaded = _load_time(stg, loaded_at)
    session_tz = _session_tz(stg)
    created = to_utc_timestamp_ntz(
        "transfer_created_time_raw", stg.schema["transfer_created_time_raw"].dataType, session_tz
    )
    updated = to_utc_timestamp_ntz(
        "transfer_updated_time_raw", stg.schema["transfer_updated_time_raw"].dataType, session_tz
    )
    typed = stg.filter(F.col("transfer_id").isNotNull()).select(
        "transfer_id",
        "sender_id",
        "receiver_id",
        "token_id",
        parse_decimal("amount_raw").alias("amount"),
        F.when(F.col("status").isin("SUCCESS", "success"), F.lit("SUCCESS"))
        .otherwise(F.col("status"))
        .alias("status"),
        created.alias("event_ts_utc"),
        updated.alias("updated_at_utc"),
    )
    return typed.select(
        "*",
        F.timestamp_add("HOUR", F.lit(JAKARTA_HOURS), F.col("event_ts_utc")).alias("event_dt_jkt"),
        F.timestamp_add("HOUR", F.lit(JAKARTA_HOURS), F.col("updated_at_utc")).alias("updated_dt_jkt"),
        loaded.alias("loaded_at_utc"),
    )


def latest_trades(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id``: the latest update wins, then the greatest status, then the rest."""
    return latest_per_key(trades, "trade_id", TRADE_VERSION, exclude=["loaded_at_utc"])


def latest_transfers(p2p: DataFrame) -> DataFrame:
    """One row per ``transfer_id``: the latest update wins, then the greatest status, then the rest."""
    return latest_per_key(p2p, "transfer_id", TRANSFER_VERSION, exclude=["loaded_at_utc"])
