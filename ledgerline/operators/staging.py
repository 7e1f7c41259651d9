"""Staging: rename raw fields and lightly clean codes; nothing is parsed or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_code


def stage_trades(raw: DataFrame) -> DataFrame:
    """Raw trades with ``side`` and ``status`` trimmed and upper-cased, numbers and times as text.

    NULL ids and repeated rows stay; price, quantity and both times keep their raw text under a
    ``_raw`` suffix.
    """
    return raw.select(
        "trade_id",
        "user_id",
        "token_id",
        clean_code("side").alias("side"),
        F.col("price_usd").alias("price_usd_raw"),
        F.col("quantity").alias("quantity_raw"),
        clean_code("status").alias("status"),
        F.col("trade_created_time").alias("trade_created_time_raw"),
        F.col("trade_updated_time").alias("trade_updated_time_raw"),
    )


def stage_p2p(raw: DataFrame) -> DataFrame:
    """Raw transfers with amount and times renamed with a ``_raw`` suffix; status untouched."""
    return raw.select(
        "transfer_id",
        "sender_id",
        "receiver_id",
        "token_id",
        F.col("amount").alias("amount_raw"),
        "status",
        F.col("transfer_created_time").alias("transfer_created_time_raw"),
        F.col("transfer_updated_time").alias("transfer_updated_time_raw"),
    )


def stage_users(raw: DataFrame) -> DataFrame:
    """Users: id and region as delivered, and the unparsed signup date."""
    return raw.select("user_id", "region", F.col("signup_date").alias("signup_date_raw"))


def stage_tokens(raw: DataFrame) -> DataFrame:
    """Tokens: id, display name and category as delivered."""
    return raw.select("token_id", "token_name", "category")
