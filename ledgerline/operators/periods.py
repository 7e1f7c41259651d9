"""Calendar grains shared by the marts: the period column each grain groups by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.times import day_id, iso_week_id, month_id

GRAINS = ("daily", "weekly", "monthly", "lifetime")


def period_key(grain: str, ts: str = "event_ts_utc") -> tuple[str, Column]:
    """Name and value of the period column of a concentration mart for ``grain``."""
    date = F.to_date(F.col(ts))
    if grain == "daily":
        return "date", date
    if grain == "weekly":
        return "week_id", iso_week_id(date)
    if grain == "monthly":
        return "month_id", month_id(date)
    raise ValueError(f"unknown grain {grain!r}; expected daily, weekly or monthly")


def period_id(grain: str, ts: str = "event_ts_utc") -> Column:
    """Text id of the period of a summary row: '2025-10-15', '2025-42', '2025-10' or 'all_time'."""
    date = F.to_date(F.col(ts))
    if grain == "daily":
        return day_id(date)
    if grain == "weekly":
        return iso_week_id(date)
    if grain == "monthly":
        return month_id(date)
    if grain == "lifetime":
        return F.lit("all_time")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
