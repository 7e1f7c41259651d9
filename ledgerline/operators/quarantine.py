"""Tagging raw trades with every fault that keeps them from being used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import parse_decimal
from ledgerline.functions.text import clean_code
from ledgerline.functions.times import to_utc_timestamp_ntz
from ledgerline.operators.assertions import ACCEPTED_TRADE_STATUSES


def with_faults(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Raw trades with a ``reasons`` array of their faults in a fixed order, empty for usable rows.

    A NULL user or status is no fault, and neither are repeated rows or readable numbers of any size.
    """
    known = users.where("user_id is not null").select(F.col("user_id").alias("__known")).distinct()
    joined = raw.join(known, F.col("user_id") == F.col("__known"), "left")
    created = to_utc_timestamp_ntz("trade_created_time", raw.schema["trade_created_time"].dataType)
    faults = {
        "missing_trade_id": F.col("trade_id").isNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("__known").isNull(),
        "invalid_status": ~F.coalesce(clean_code("status").isin(*ACCEPTED_TRADE_STATUSES), F.lit(True)),
        "bad_price": parse_decimal("price_usd").isNull(),
        "bad_quantity": parse_decimal("quantity").isNull(),
        "bad_created_time": created.isNull(),
    }
    return joined.select(*raw.columns, F.array_compact(F.array(*[F.when(found, name) for name, found in faults.items()])).alias("reasons"))
