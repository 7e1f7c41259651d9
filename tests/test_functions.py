"""Column functions against plain Python statements of the same rules, on made-up odd values."""

import datetime as dt
import random
import re

import pytest

from ledgerline.functions.numbers import parse_decimal
from ledgerline.functions.text import clean_code, trim_all
from ledgerline.functions.times import iso_week_id, month_id, to_utc_timestamp_ntz
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        　"
TIME = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?")
NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def expected_time(text):
    if text is None:
        return None
    m = TIME.fullmatch(text)
    if not m:
        return None
    date, clock, zone = m.groups()
    frac = ""
    if "." in clock:
        clock, frac = clock.split(".")
    try:
        local = dt.datetime.strptime(f"{date} {clock}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    local = local.replace(microsecond=int((frac + "000000")[:6]))
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


def expected_number(text):
    if text is None:
        return None
    t = text.strip(SPACES)
    if NUMBER.fullmatch(t) or re.fullmatch(r"[+-]?(inf|infinity|nan)", t.lower()):
        return float(t)
    return None


def _times(seed, n=3000):
    rng = random.Random(seed)
    pieces = ["2024-05-01", "2025-02-29", "2024-02-29", "2024-13-01", "1999-12-31", "2024-5-01", "+024-05-01", "20245-05-01"]
    clocks = ["10:00:00", "23:59:59", "24:00:00", "10:00", "1:00:00", "10:0a:00", "00:00:60", "10:00:5", "10:00:5 "]
    fracs = ["", ".1", ".123456", ".1234567", ".", ".x"]
    zones = ["", "Z", "+07:00", "-05:30", "+0700", "UTC", " ", "z", "+7:00", "\n", "Z\n", "+07:00\n", "\t"]
    out = [None, "", "N/A", "yesterday", "31/12/2024 10:00", "2024-05-01", " 2024-05-01 10:00:00", "2024-05-01  10:00:00"]
    for _ in range(n):
        out.append(rng.choice(pieces) + rng.choice([" ", "T", "t", "_"]) + rng.choice(clocks) + rng.choice(fracs) + rng.choice(zones))
    return out


def test_time_parsing_matches_the_rule(spark):
    values = _times(1)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(to_utc_timestamp_ntz("s", T.StringType()).alias("t")).collect()]
    for v, g in zip(values, got):
        assert g == expected_time(v), v


def test_number_parsing_matches_the_rule(spark):
    # Made-up messy exports: padding, separators, currency, hex and Java suffixes.
    values = [None, "", "n/a", "NULL", "-", "--", "1", "-5", "+2.50", "1e-3", "1E5", "5.", ".5", "1,234.50", "$45.00",
              "12.5.1", "0x1f", "1d", "2f", "1_000", "1 000", " 0.25 ", "\t7\n", "\xa03.5　", "inf", "-Infinity",
              "NaN", "nan-ish", "abc", "7,5", "0", "-0.0"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.x for r in df.select(parse_decimal("s").alias("x")).collect()]
    for v, g in zip(values, got):
        want = expected_number(v)
        if want is not None and want != want:
            assert g != g, v
        else:
            assert g == want, v


def test_trim_and_codes(spark):
    values = [None, "", " filled ", "sell\t", "　Buy\xa0", "\n\x85SUCCESS ", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(trim_all("s").alias("t"), clean_code("s").alias("c")).collect()
    assert [r.t for r in rows] == [None if v is None else v.strip(SPACES) for v in values]
    assert [r.c for r in rows] == [None if v is None else v.strip(SPACES).upper() for v in values]


@pytest.mark.parametrize(
    "day,week,month",
    [(dt.date(2024, 12, 30), "2025-01", "2024-12"), (dt.date(2024, 12, 29), "2024-52", "2024-12"),
     (dt.date(2021, 1, 3), "2020-53", "2021-01"), (None, None, None)],
)
def test_period_ids(spark, day, week, month):
    df = spark.createDataFrame([(day,)], "d date")
    row = df.select(iso_week_id(F.col("d")).alias("w"), month_id(F.col("d")).alias("m")).collect()[0]
    assert (row.w, row.m) == (week, month)


def test_instants_become_utc_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 10, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    tz = spark.conf.get("spark.sql.session.timeZone")
    got = df.select(to_utc_timestamp_ntz("t", T.TimestampType(), tz).alias("u")).collect()[0].u
    assert got == dt.datetime(2024, 5, 1, 10, 0)


@pytest.mark.parametrize("tz", ["Asia/Jakarta", "Europe/Berlin", "America/Sao_Paulo", "Asia/Kolkata", "UTC"])
def test_wall_clock_agrees_with_zone_rules(spark, tz):
    from ledgerline.functions.times import local_wall_clock

    stamps = [dt.datetime(y, m, d, h) for y in (1950, 1963, 1964, 1990, 2024, 2025, 2150) for m in (1, 3, 7, 10) for d in (1, 27) for h in (0, 1, 23)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    rows = df.select(
        local_wall_clock("t", tz).alias("fast"), F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("t")).alias("rules")
    ).collect()
    assert all(r.fast == r.rules for r in rows)


def test_times_of_any_date_and_length(spark):
    from ledgerline.operators.facts import fact_trades
    from ledgerline.operators.staging import stage_trades

    long_fraction = "2024-05-01 10:00:00." + "1234567" * 10
    rows = [("T1", "1900-01-01 00:00:00"), ("T2", long_fraction)]
    names = ["trade_id", "trade_created_time", "user_id", "token_id", "side", "price_usd", "quantity", "status", "trade_updated_time"]
    raw = spark.createDataFrame([(*r, *[None] * 7) for r in rows], ", ".join(f"{n} string" for n in names))
    found = {r["trade_id"]: (r["event_ts_utc"], r["event_dt_jkt"]) for r in fact_trades(stage_trades(raw)).collect()}
    assert found["T1"] == (dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1, 7))
    assert found["T2"][0] == dt.datetime(2024, 5, 1, 10, 0, 0, 123456)


def test_instants_in_a_repeated_hour_keep_their_utc_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (1730611800), (1730615400) AS v(s)")
        found = [r[0] for r in instants.select(to_utc_timestamp_ntz("t", instants.schema["t"].dataType, "America/New_York")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30)]


def test_codes_are_trimmed_without_a_pattern_for_each_row(spark):
    spaced = "".join(map(chr, (9, 10, 11, 12, 13, 28, 31, 32, 133, 160, 5760, 8192, 8202, 8232, 8233, 8239, 8287, 12288)))
    rows = spark.createDataFrame([(f"{spaced}a b{spaced}",), (spaced,), ("",), (None,)], "code string").select(clean_code("code").alias("code"))
    assert [r["code"] for r in rows.collect()] == ["A B", "", "", None]
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()
