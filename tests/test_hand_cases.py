"""Hand-worked edge cases: ties, window edges, the ISO year, NULLs, a zero total and orphans.

All rows are made up for the tests. Times are UTC and updated times equal created times.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import assertions, cohorts, concentration, quality, summaries
from ledgerline.operators.facts import fact_p2p, fact_trades
from ledgerline.operators.staging import stage_p2p, stage_tokens, stage_trades, stage_users
from ledgerline.sources.incremental import since_high_water_mark, upsert
from ledgerline.sources.schemas import RAW_P2P_TRANSFERS, RAW_TOKENS, RAW_TRADES, RAW_USERS

AS_OF = dt.datetime(2025, 2, 1)

TRADES = [
    ("t1", "u1", "BTC", " buy ", "100", "2", " filled ", "2024-12-29 18:00:00"),
    ("t2", "u1", "USDT", " buy ", "1", "50", "FAILED", "2024-12-30 10:00:00"),
    ("t3", "u2", "BTC", " buy ", "150", "1", "FILLED", "2024-12-30 12:00:00"),
    ("t4", "u3", "XYZ", " buy ", "abc", "1", None, "2025-01-31 00:00:00"),
    ("t5", "u4", "BTC", " buy ", "10", "1", "PENDING", None),
    ("t6", "u9", "BTC", " buy ", "0", "1", "SUCCESS", "2025-01-02 00:00:00"),
    (None, "u1", "BTC", " buy ", "1", "1", "FILLED", "2024-12-01 00:00:00"),
]
TRANSFERS = [
    ("p1", "u1", "u2", "BTC", "5", "success", dt.datetime(2025, 1, 10, 9)),
    ("p2", "u2", "u5", "USDT", "7", "Success", dt.datetime(2024, 12, 30, 12)),
    ("p3", "u3", "u1", "USDT", "x", "FAILED", dt.datetime(2025, 1, 1, 8)),
]
USERS = [("u1", "ID", "2024-01-01"), ("u2", "ID", None), ("u3", "SG", None), ("u4", None, None), ("u5", "SG", None)]
TOKENS = [("BTC", "Bitcoin", "L1"), ("USDT", "Tether", "stable")]


def _trades(spark, rows=TRADES):
    raw = spark.createDataFrame([r + (r[7],) for r in rows], RAW_TRADES)
    return fact_trades(stage_trades(raw))


def _p2p(spark):
    raw = spark.createDataFrame([r + (r[6],) for r in TRANSFERS], RAW_P2P_TRANSFERS)
    return fact_p2p(stage_p2p(raw))


def _users(spark):
    return stage_users(spark.createDataFrame(USERS, RAW_USERS))


def _tokens(spark):
    return stage_tokens(spark.createDataFrame(TOKENS, RAW_TOKENS))


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


D = dt.date


def test_daily_concentration(spark):
    got = _rows(concentration.token_concentration(_trades(spark), "daily"), ["date", "token_id", "total_volume_usd", "market_share"])
    assert got == sorted(
        [
            (D(2024, 12, 29), "BTC", 200.0, 1.0),
            (D(2024, 12, 30), "BTC", 150.0, 0.75),
            (D(2024, 12, 30), "USDT", 50.0, 0.25),
            (D(2025, 1, 2), "BTC", 0.0, None),
        ],
        key=repr,
    )


def test_weekly_concentration_uses_iso_year(spark):
    got = _rows(concentration.token_concentration(_trades(spark), "weekly"), ["week_id", "token_id", "total_volume_usd", "market_share"])
    assert got == sorted(
        [("2024-52", "BTC", 200.0, 1.0), ("2025-01", "BTC", 150.0, 0.75), ("2025-01", "USDT", 50.0, 0.25)], key=repr
    )


def test_monthly_concentration(spark):
    got = _rows(concentration.token_concentration(_trades(spark), "monthly"), ["month_id", "token_id", "total_volume_usd", "market_share"])
    assert got == sorted(
        [("2024-12", "BTC", 350.0, 0.875), ("2024-12", "USDT", 50.0, 0.125), ("2025-01", "BTC", 0.0, None)], key=repr
    )


def test_lifetime_summary(spark):
    got = _rows(summaries.user_summary(_trades(spark), "lifetime"), summaries.SUMMARY_COLUMNS)
    assert got == sorted(
        [
            ("u1", "lifetime", "all_time", 2, 250.0, 125.0, 0),
            ("u2", "lifetime", "all_time", 1, 150.0, 150.0, 0),
            ("u3", "lifetime", "all_time", 1, None, None, 0),
            ("u9", "lifetime", "all_time", 1, 0.0, 0.0, 1),
        ],
        key=repr,
    )


def test_lifetime_summary_counting_filled(spark):
    got = {r.user_id: r.successful_trades for r in summaries.user_summary(_trades(spark), "lifetime", "FILLED").collect()}
    assert got == {"u1": 1, "u2": 1, "u3": 0, "u9": 0}


def test_retention(spark):
    df = cohorts.user_retention(_trades(spark), _p2p(spark), _users(spark), _tokens(spark))
    got = _rows(df, ["cohort_date", "cohort_type", "region", "token_category", "period_offset", "users_active_in_period"])
    assert got == sorted(
        [
            (D(2024, 12, 29), "trade_first", "ID", "L1", 0, 1),
            (D(2024, 12, 29), "trade_first", "ID", "stable", 1, 1),
            (D(2024, 12, 29), "trade_first", "ID", "L1", 12, 1),
            (D(2024, 12, 30), "trade_first", "ID", "L1", 0, 1),
            (D(2024, 12, 30), "trade_first", "ID", "stable", 0, 1),
            (D(2025, 1, 1), "p2p_first", "SG", "stable", 0, 1),
            (D(2025, 1, 1), "p2p_first", "SG", "unknown", 30, 1),
        ],
        key=repr,
    )


FUNNEL_COLS = ["cohort_date", "cohort_type", "region", "cohort_size", "did_p2p_7d", "did_trade_30d", "avg_days_to_trade"]


def test_funnel_dated_by_first_transfer(spark):
    got = _rows(cohorts.cross_product_funnel(_trades(spark), _p2p(spark), _users(spark)), FUNNEL_COLS)
    assert got == sorted(
        [
            (D(2025, 1, 10), "trade_first", "ID", 1, 1, 0, -12.0),
            (D(2024, 12, 30), "trade_first", "ID", 1, 1, 1, 0.0),
            (D(2025, 1, 1), "p2p_first", "SG", 1, 1, 1, 30.0),
            (None, "unknown", None, 1, 0, 0, None),
        ],
        key=repr,
    )


def test_funnel_dated_by_first_activity(spark):
    df = cohorts.cross_product_funnel(_trades(spark), _p2p(spark), _users(spark), anchor="first_activity")
    got = _rows(df, FUNNEL_COLS)
    assert (D(2024, 12, 29), "trade_first", "ID", 1, 0, 1, 0.0) in got
    assert (D(2025, 1, 10), "trade_first", "ID", 1, 1, 0, -12.0) not in got
    assert all(r[6] is None or r[6] >= 0 for r in got)


def test_repeated_user_counts_twice_in_flags_once_in_size(spark):
    users = stage_users(spark.createDataFrame(USERS + [("u2", "ID", None)], RAW_USERS))
    df = cohorts.cross_product_funnel(_trades(spark), _p2p(spark), users)
    row = df.filter(F.col("cohort_date") == D(2024, 12, 30)).collect()[0]
    assert (row.cohort_size, row.did_p2p_7d, row.did_trade_30d) == (1, 2, 2)


@pytest.mark.parametrize("exact", [False, True])
def test_quality_report(spark, exact):
    df = quality.data_quality_report(_trades(spark), _p2p(spark), AS_OF, exact=exact)
    got = _rows(df, ["snapshot_date", "check_name", "cnt"])
    assert got == sorted(
        [
            (D(2024, 12, 30), "failed_trades", 1),
            (D(2025, 1, 2), "failed_trades", 1),
            (D(2025, 1, 31), "failed_trades", 1),
            (None, "failed_trades", 1),
            (D(2025, 2, 1), "high_value_trades", 4),
            (D(2025, 2, 1), "high_p2p_transfers", 0),
        ],
        key=repr,
    )


def test_quality_report_counts_a_repeated_trade(spark):
    trades = _trades(spark, TRADES + [TRADES[2]])
    got = _rows(quality.duplicate_trades(trades), ["snapshot_date", "check_name", "cnt"])
    assert got == [(D(2024, 12, 30), "duplicate_trades", 1)]


def test_assertions(spark):
    raw = spark.createDataFrame([r + (r[7],) for r in TRADES], RAW_TRADES)
    staged, facts = stage_trades(raw), _trades(spark)
    assert assertions.not_null(staged, "trade_id").count() == 1
    assert assertions.unique(staged, "trade_id").count() == 0
    assert [r.status for r in assertions.accepted_values(staged, "status", assertions.ACCEPTED_TRADE_STATUSES).collect()] == ["SUCCESS"]
    assert assertions.not_null(facts, "trade_id").count() == 0
    assert [r.user_id for r in assertions.relationships(facts, "user_id", _users(spark), "user_id").collect()] == ["u9"]
    report = {(r.model, r.test_name): (r.failures, r.status) for r in assertions.trade_data_tests(staged, facts, _users(spark)).collect()}
    assert report == {
        ("stg_trades", "not_null"): (1, "fail"),
        ("stg_trades", "unique"): (0, "pass"),
        ("stg_trades", "accepted_values"): (1, "fail"),
        ("fact_trades", "not_null"): (0, "pass"),
        ("fact_trades", "relationships"): (1, "fail"),
    }


def test_upsert_replaces_inserts_and_matches_null_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    merged = upsert(target, source, ["k"])
    assert _rows(merged, ["k", "v"]) == sorted([("a", 1), ("b", 20), ("c", 30), (None, 40)], key=repr)
    assert _rows(upsert(merged, source, ["k"]), ["k", "v"]) == _rows(merged, ["k", "v"])


def test_upsert_into_empty_target(spark):
    target = spark.createDataFrame([], "k string, v int")
    source = spark.createDataFrame([("b", 20), (None, 40)], "k string, v int")
    assert _rows(upsert(target, source, ["k"]), ["k", "v"]) == sorted([("b", 20), (None, 40)], key=repr)


def test_high_water_mark(spark):
    source = spark.createDataFrame(
        [(D(2024, 12, 31),), (D(2025, 1, 1),), (D(2025, 1, 2),), (None,)], "d date"
    )
    target = spark.createDataFrame([(D(2024, 12, 1),), (D(2025, 1, 1),)], "d date")
    assert sorted(r.d for r in since_high_water_mark(source, target, "d").collect()) == [D(2025, 1, 1), D(2025, 1, 2)]
    empty = spark.createDataFrame([], "d date")
    assert len(since_high_water_mark(source, empty, "d").collect()) == 3
    assert len(since_high_water_mark(source, None, "d").collect()) == 3


def test_transfers_above_their_tokens_threshold_are_counted(spark):
    when = AS_OF - dt.timedelta(days=1)
    rows = [("a", when, 1.0)] * 999 + [("a", when, 50.0), ("a", AS_OF - dt.timedelta(days=90), 50.0), ("b", when, 70.0), (None, when, 9e9)]
    transfers = spark.createDataFrame(rows, "token_id string, event_ts_utc timestamp_ntz, amount double")
    for exact in (False, True):
        assert quality.high_p2p_transfers(transfers, AS_OF, exact=exact).first()["cnt"] == 2
