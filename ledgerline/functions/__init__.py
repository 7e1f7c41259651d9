"""Column expressions shared by the operators. All are built-in Spark expressions."""

from ledgerline.functions.text import clean_code, trim_all
from ledgerline.functions.numbers import parse_decimal
from ledgerline.functions.times import (
    day_id,
    iso_week_id,
    local_wall_clock,
    month_id,
    timestamp_literal,
    to_utc_timestamp_ntz,
)

__all__ = [
    "clean_code",
    "trim_all",
    "parse_decimal",
    "day_id",
    "iso_week_id",
    "local_wall_clock",
    "month_id",
    "timestamp_literal",
    "to_utc_timestamp_ntz",
]
