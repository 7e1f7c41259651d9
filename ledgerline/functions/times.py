"""Time parsing and calendar period ids.

Every timestamp the library produces is ``timestamp_ntz`` holding UTC wall-clock time, so results
never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import functools
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What may follow the seconds: an optional fraction, then nothing, 'Z' or a '+HH:MM' offset.
_TIME_SUFFIX = r"^([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _text_to_utc(text: Column) -> Column:
    # 'YYYY-MM-DD HH:MM:SS[.fraction]' with a space or 'T', checked cheaply: the separators of the first 19
    # characters sit at known positions, Spark's cast rejects any non-digit between them, a digit in the last
    # place leaves no white space that the cast would trim, and only the rare text longer than that runs a pattern on its suffix. A cast to
    # timestamp_ntz ignores an offset, so values that end in one are shifted by it.
    n = F.length(text)
    prefix = (
        (n >= 19)
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 11, 1).isin(" ", "T")
        & (F.substring(text, 14, 1) == ":")
        & (F.substring(text, 17, 1) == ":")
        & F.substring(text, 19, 1).between("0", "9")
    )
    suffix = F.substring(text, 20, 2**31 - 1)
    valid = prefix & ((n == 19) | suffix.rlike(_TIME_SUFFIX))
    local = text.try_cast("timestamp_ntz")
    sign = F.substring(suffix, -6, 1)
    offset_seconds = (F.substring(suffix, -5, 2).cast("int") * 3600 + F.substring(suffix, -2, 2).cast("int") * 60) * F.when(
        sign == "-", F.lit(-1)
    ).otherwise(F.lit(1))
    shifted = F.when((n > 19) & sign.isin("+", "-"), F.timestamp_add("SECOND", -offset_seconds, local)).otherwise(local)
    return F.when(valid, shifted)


def to_utc_timestamp_ntz(col: Column | str, data_type: T.DataType, session_tz: str = "UTC") -> Column:
    """Turn a raw time column into a UTC ``timestamp_ntz``.

    Text is parsed strictly: an offset is converted to UTC, none means UTC, and blank, junk or
    impossible dates give NULL. ``timestamp_ntz`` input is taken as UTC already; ``timestamp``
    input (an instant) is rendered in UTC; dates become UTC midnight.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, T.TimestampNTZType):
        return c
    if isinstance(data_type, T.TimestampType):
        seconds = (F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
        return timestamp_literal(dt.datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)
    if isinstance(data_type, T.DateType):
        return c.cast("timestamp_ntz")
    if isinstance(data_type, T.StringType):
        return _text_to_utc(c)
    raise TypeError(f"cannot read a time from a column of type {data_type.simpleString()}")


@functools.lru_cache(maxsize=64)
def fixed_offset_since(tz: str) -> tuple[dt.datetime, int] | None:
    """``(since, seconds)`` when ``tz`` keeps one UTC offset from ``since`` (UTC) onwards.

    Found by stepping day by day through the zone's rules up to 2200; a zone that still changes
    offset after 2100 (daylight saving time) gives ``None``, as do unknown zones and systems
    without a time-zone database.
    """
    try:
        zone = ZoneInfo(tz)
    except (ZoneInfoNotFoundError, ValueError):
        return None
    utc = dt.timezone.utc
    day = dt.timedelta(days=1)
    end = dt.datetime(2200, 1, 1, tzinfo=utc)
    t = dt.datetime(1850, 1, 1, tzinfo=utc)
    last_offset, since = t.astimezone(zone).utcoffset(), t
    while t < end:
        t += day
        offset = t.astimezone(zone).utcoffset()
        if offset != last_offset:
            last_offset, since = offset, t
    if since >= dt.datetime(2100, 1, 1, tzinfo=utc):
        return None
    return since.replace(tzinfo=None), int(last_offset.total_seconds())


def local_wall_clock(utc_col: Column | str, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC ``timestamp_ntz``.

    Where the zone has kept a single offset since some instant (Asia/Jakarta: UTC+7 since the
    1960s), later times just add that offset, which is far cheaper per row than a zone-rule
    lookup; earlier times, and zones with daylight saving time, use ``convert_timezone``.
    """
    c = F.col(utc_col) if isinstance(utc_col, str) else utc_col
    converted = F.convert_timezone(F.lit("UTC"), F.lit(tz), c)
    fixed = fixed_offset_since(tz)
    if fixed is None:
        return converted
    since, seconds = fixed
    return F.when(c >= timestamp_literal(since), F.timestamp_add("SECOND", F.lit(seconds), c)).otherwise(converted)


def timestamp_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a UTC instant (naive values are taken as UTC)."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def whole_seconds(time: Column) -> Column:
    """Seconds since 1970 of a ``timestamp_ntz``, fraction dropped, whatever the session's time zone."""
    return F.unix_date(F.to_date(time)).cast("bigint") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def run_time() -> dt.datetime:
    """The current UTC time, fixed once per job so every task stamps the same load time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def day_id(date_col: Column) -> Column:
    """'YYYY-MM-DD' of a date."""
    return date_col.cast("string")


def month_id(date_col: Column) -> Column:
    """'YYYY-MM' of a date; NULL for a NULL date."""
    return F.concat(
        F.lpad(F.year(date_col).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(F.month(date_col).cast("string"), 2, "0"),
    )


def iso_week_id(date_col: Column) -> Column:
    """ISO 8601 week-numbering year, '-', and two-digit ISO week; 2024-12-30 gives '2025-01'."""
    return F.concat(
        F.lpad(F.extract(F.lit("YEAROFWEEK"), date_col).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(F.weekofyear(date_col).cast("string"), 2, "0"),
    )
