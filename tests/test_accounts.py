"""Compliance screens, concentration, price bars, growth and churn: worked cases, and all rows against reference SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import accounts, growth, holdings
from ledgerline.operators.asof import latest_before
from ledgerline.plans import account_jobs, warehouse_jobs
from ledgerline.plans import account_sql as S
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    account_jobs.p2p_transfers_usd: S.TRANSFERS_USD_SQL,
    account_jobs.reversed_trades: S.REVERSED_TRADES_SQL,
    account_jobs.account_positions: S.ACCOUNT_POSITIONS_SQL,
    account_jobs.account_concentration_monthly: S.ACCOUNT_CONCENTRATION_SQL,
    account_jobs.token_price_bars_hourly: S.PRICE_BARS_SQL,
    account_jobs.user_growth_monthly: S.USER_GROWTH_SQL,
    account_jobs.active_users_rolling: S.ACTIVE_USERS_ROLLING_SQL,
    account_jobs.signup_activation: S.SIGNUP_ACTIVATION_SQL,
    account_jobs.p2p_quality_report: S.TRANSFER_QUALITY_SQL,
    account_jobs.unregistered_accounts: S.UNREGISTERED_ACCOUNTS_SQL,
    account_jobs.account_screening_report: S.SCREENING_SQL,
    account_jobs.token_holders_monthly: S.TOKEN_HOLDERS_SQL,
    account_jobs.account_value_at_risk: S.VALUE_AT_RISK_SQL,
    warehouse_jobs.trade_status_snapshots: S.STATUS_SNAPSHOTS_SQL,
    warehouse_jobs.trade_merge_by_month: S.MERGE_BY_MONTH_SQL,
}
TRADE = "trade_id string, user_id string, token_id string, side string, price_usd double, quantity double, trade_value_usd double, status string, event_ts_utc timestamp_ntz"
TRANSFER = "transfer_id string, sender_id string, receiver_id string, token_id string, amount double, status string, event_ts_utc timestamp_ntz"


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, tables):
    location = request.getfixturevalue(tables)
    columns, rows = spark_rows(job(spark, location))
    assert_same_rows(rows, duckdb_rows(CASES[job], location, columns))


def at(text):
    return dt.datetime.fromisoformat(f"2024-05-{text}") if text else None


def trade(i, when, user="u", token="A", side="BUY", price=1.0, quantity=1.0, status="FILLED"):
    value = None if price is None or quantity is None else price * quantity
    return (i, user, token, side, price, quantity, value, status, at(when))


def test_a_transfer_takes_the_last_price_before_it(spark):
    trades = [
        trade("t1", "01 10:00:00", price=5.0),
        trade("t9", "02 10:00:00", price=7.0),
        trade("t2", "02 10:00:00", price=6.0),
        trade("t3", "02 10:00:01", price=8.0),
        trade("t4", "02 09:59:59", price=99.0, status="FAILED"),
        trade("t5", "02 09:59:59", price=float("inf")),
        trade("t6", None, price=3.0),
        trade("t7", "02 00:00:00", token=None, price=4.0),
    ]
    transfers = [
        ("same time", "a", "b", "A", 2.0, "SUCCESS", at("02 10:00:00")),
        ("days later", "a", "b", "A", None, None, at("30 23:00:00")),
        ("just before", "a", "b", "A", 2.0, "FAILED", at("02 09:59:59.999999")),
        ("too early", "a", "b", "A", 2.0, "SUCCESS", at("01 09:59:59")),
        ("no token", "a", "b", None, 2.0, "SUCCESS", at("03 10:00:00")),
        ("no time", "a", "b", "A", 2.0, "SUCCESS", None),
        ("other", "a", "b", "a", 2.0, "SUCCESS", at("03 10:00:00")),
    ]
    found = accounts.transfers_in_usd(spark.createDataFrame(transfers, TRANSFER), spark.createDataFrame(trades, TRADE)).collect()
    assert {r["transfer_id"]: (r["price_usd"], r["amount_usd"]) for r in found} == {
        "same time": (7.0, 14.0), "days later": (8.0, None), "just before": (5.0, 10.0), "too early": (None, None),
        "no token": (None, None), "no time": (None, None), "other": (None, None),
    }


def test_the_block_length_changes_no_as_of_value(spark):
    choose = random.Random(2)
    moment = lambda: dt.datetime(1969, 12, 31, 20) + dt.timedelta(seconds=choose.randint(0, 40_000))
    events = [(choose.choice("AB"), moment(), f"e{i:03}", i) for i in range(300)]
    rows = [(i, choose.choice("ABC"), moment()) for i in range(300)] * 2
    expected = []
    for i, by, when in rows:
        earlier = [(t, tie, v) for b, t, tie, v in events if b == by and t <= when]
        expected.append((i, max(earlier)[2] if earlier else None))
    asked = spark.createDataFrame(rows, "id int, by string, time timestamp_ntz")
    known = spark.createDataFrame(events, "by string, time timestamp_ntz, tie string, value int")
    for seconds in (60, 3600, 10**6):
        found = latest_before(asked, known, "by", "time", "tie", ["value"], seconds)
        assert sorted((r["id"], r["value"] is None, r["value"]) for r in found.collect()) == sorted((i, v is None, v) for i, v in expected)


def test_reversals_at_the_limit_and_over_a_block_edge(spark):
    trades = [
        trade("1", "01 10:00:00"), trade("2", "01 10:05:00", side="SELL"),  # exactly five minutes
        trade("3", "01 11:58:00", user="edge"), trade("4", "01 12:01:00", user="edge", side="SELL", price=None),  # over the full hour
        trade("5", "01 10:00:00", user="late"), trade("6", "01 10:05:00.000001", user="late", side="SELL"),
        trade("7", "01 10:00:00", user="same"), trade("8", "01 10:01:00", user="same"),
        trade("9", "01 10:00:00", user="tie"), trade("10", "01 10:00:00", user="tie", side="SELL"), trade("11", "05 10:00:00", user="tie"),
        trade("12", "01 10:00:00", user="token"), trade("13", "01 10:01:00", user="token", side="SELL", token="B"),
        trade("14", "01 10:00:00", user=None), trade("15", "01 10:01:00", user=None, side="SELL"),
    ]
    frame = spark.createDataFrame(trades, TRADE)
    expected = [("edge", 2, 2, 1.0), ("tie", 3, 2, 2.0), ("u", 2, 2, 2.0)]
    swapped = frame.withColumn("side", F.when(F.col("side") == "BUY", "SELL").otherwise("BUY"))
    for df in (frame, swapped):
        found = accounts.reversed_trades(df).drop("token_id").collect()
        assert sorted(tuple(r) for r in found) == expected


def test_chains_of_transfers_link_accounts(spark):
    rows = [("c", "b", "SUCCESS"), ("b", "a", " success\t"), ("d", "a", "Success"), ("x", "y", "success"), ("y", "a", "FAILED"), ("z", "z", "SUCCESS"), (None, "q", "SUCCESS"), ("y", "x", "SUCCESS")]
    found = accounts.linked_accounts(spark.createDataFrame(rows, "sender_id string, receiver_id string, status string"))
    assert sorted(tuple(r) for r in found.collect()) == [(u, "a", 4) for u in "abcd"] + [(u, "x", 2) for u in "xy"]


def test_concentration_with_ties_unnamed_accounts_and_a_zero_month(spark):
    april, june = dt.datetime(2024, 4, 30, 23, 59), dt.datetime(2024, 6, 1)
    rows = [(f"u{i:02}", 5.0, april) for i in range(12)] + [(None, 40.0, april), ("u", None, april), ("u", 5.0, None)]
    rows += [(None, 3.0, june), ("a", 2.0, dt.datetime(2024, 7, 1)), ("a", -2.0, dt.datetime(2024, 7, 2))]
    found = accounts.account_concentration(spark.createDataFrame(rows, "user_id string, trade_value_usd double, event_ts_utc timestamp_ntz")).orderBy("month_id").collect()
    assert tuple(found[0]) == ("2024-04", 12, 100.0, "u00", 0.05, 0.5, pytest.approx(0.03))
    assert tuple(found[1]) == ("2024-06", 0, 3.0, None, None, None, None) and len(found) == 2


def test_bars_open_and_close_by_time_and_then_id(spark):
    trades = [
        trade("b", "01 10:00:00", price=2.0, quantity=3.0), trade("a", "01 10:00:00", price=4.0), trade("c", "01 10:59:59", price=1.0),
        trade("d", "01 10:59:59", price=3.0), trade("e", "01 11:00:00", price=9.0), trade("f", "01 10:30:00", price=0.0), trade("g", "01 10:30:00", status=None),
    ]
    first, second = accounts.price_bars(spark.createDataFrame(trades, TRADE)).orderBy("hour_start_utc").collect()
    assert tuple(first) == ("A", at("01 10:00:00"), 4.0, 4.0, 1.0, 3.0, pytest.approx(14 / 6), 6.0, 14.0, 4)
    assert second["hour_start_utc"] == at("01 11:00:00") and second["trades"] == 1


def test_growth_has_a_row_for_a_month_without_activity(spark):
    day = lambda month: dt.datetime(2024, month, 15)
    trades = spark.createDataFrame([("a", day(1)), ("b", day(1)), ("a", day(2)), ("b", day(4)), ("b", day(4)), (None, day(7)), ("z", None)], "user_id string, event_ts_utc timestamp_ntz").withColumn("token_id", F.lit("A"))
    transfers = spark.createDataFrame([("c", day(2)), ("a", day(2))], "sender_id string, event_ts_utc timestamp_ntz").withColumn("token_id", F.lit("A"))
    found = growth.user_growth(trades, transfers).orderBy("month_id").collect()
    assert [tuple(r) for r in found] == [("2024-01", 2, 2, 0, 0, 0), ("2024-02", 2, 1, 1, 0, 1), ("2024-03", 0, 0, 0, 0, 2), ("2024-04", 1, 0, 0, 1, 0)]


def test_rolling_counts_reach_back_over_empty_dates(spark):
    day = lambda d: dt.datetime(2024, 5, 1) + dt.timedelta(days=d)
    trades = spark.createDataFrame([("a", day(0)), ("a", day(0)), ("b", day(1)), ("a", day(3)), ("b", day(32)), (None, day(50))], "user_id string, event_ts_utc timestamp_ntz").withColumn("token_id", F.lit("A"))
    none = spark.createDataFrame([], "sender_id string, event_ts_utc timestamp_ntz, token_id string")
    found = growth.rolling_active_users(trades, none).orderBy("activity_date").collect()
    counts = [tuple(r)[1:4] for r in found]
    assert len(counts) == 33 and counts[:4] == [(1, 1, 1), (1, 2, 2), (0, 2, 2), (1, 2, 2)]
    assert counts[7:11] == [(0, 2, 2), (0, 1, 2), (0, 1, 2), (0, 0, 2)] and counts[30:] == [(0, 0, 2), (0, 0, 1), (1, 1, 2)]


def test_churn_is_ranked_and_calibrated_on_users_kept_out(spark, sf001):
    rows = account_jobs.churn_scores(spark, sf001).toPandas()
    assert not rows["user_id"].duplicated().any() and rows["churn_score"].between(0, 1).all()
    test = rows[rows["is_test"]]
    assert 0.15 <= len(test) / len(rows) <= 0.25
    order, churned = test["churn_score"].rank(), test["churned"]
    n, others = churned.sum(), (~churned).sum()
    assert (order[churned].sum() - n * (n + 1) / 2) / (n * others) >= 0.6
    assert abs(test["churn_score"].mean() - churned.mean()) < 0.1


def test_later_activity_of_test_users_changes_no_score(spark):
    choose, cutoff = random.Random(1), dt.datetime(2024, 5, 1)
    rows = [(f"u{i}", cutoff + dt.timedelta(hours=choose.randint(-2000, 20 * (i % 40)))) for i in range(400) for _ in range(5)]
    trades = spark.createDataFrame(rows, "user_id string, event_ts_utc timestamp_ntz").withColumn("token_id", F.lit("A"))
    none = spark.createDataFrame([], "sender_id string, event_ts_utc timestamp_ntz, token_id string")
    scores = {r["user_id"]: r for r in growth.churn_scores(trades, none, cutoff).collect()}
    test = [u for u, r in scores.items() if r["is_test"]]
    without = trades.where(~F.col("user_id").isin(test) | (F.col("event_ts_utc") < F.lit(cutoff).cast("timestamp_ntz")))
    again = {r["user_id"]: r["churn_score"] for r in growth.churn_scores(without, none, cutoff).collect()}
    assert len(test) > 40 and again == {u: pytest.approx(r["churn_score"], abs=1e-9) for u, r in scores.items()}


def test_holdings_last_until_they_move_again(spark):
    trades = [
        trade("1", "05 10:00:00", "u", quantity=30.0),
        trade("2", "06 10:00:00", "v", quantity=10.0),
        trade("3", "07 10:00:00", "w", quantity=5.0, side="SELL"),  # sold without having any: no holder
        ("4", "u", "A", "SELL", 1.0, 30.0, 30.0, "FILLED", dt.datetime(2024, 8, 1)),
        ("5", "x", "B", "BUY", 1.0, 1.0, 1.0, "FILLED", dt.datetime(2024, 9, 1)),
    ]
    found = holdings.monthly_holders(spark.createDataFrame(trades, TRADE), spark.createDataFrame([], TRANSFER)).collect()
    both = ("A", 2, 40.0, "u", 0.75, 1.0, 0.625)
    one = ("A", 1, 10.0, "v", 1.0, 1.0, 1.0)
    assert sorted(tuple(r) for r in found) == [("2024-05", *both), ("2024-06", *both), ("2024-07", *both), ("2024-08", *one), ("2024-09", *one), ("2024-09", "B", 1, 1.0, "x", 1.0, 1.0, 1.0)]


def test_the_third_largest_daily_loss(spark):
    prices = [100.0, 50.0, 50.0, 40.0, 36.0, 72.0]  # losses of 50, 0, 20 and 10 %, then a gain
    trades = [trade(f"{i}", f"{i + 1:02d} 10:00:00", None, price=p) for i, p in enumerate(prices)]
    trades += [trade("u1", "06 09:00:00", "u", price=1.0, quantity=2.0), trade("u2", "06 09:00:00", "u", "never priced", price=None)]
    trades += [trade("v1", "06 09:00:00", "v", "C", price=3.0)]
    found = holdings.value_at_risk(spark.createDataFrame(trades, TRADE), spark.createDataFrame([], TRANSFER), dt.date(2024, 5, 6), days=5)
    got = {r["user_id"]: (r["value_usd"], r["largest_token_share"], round(r["var_99_usd"], 9)) for r in found.collect()}
    assert got == {"u": (144.0, 1.0, 14.4), "v": (3.0, 1.0, 0.0)}


def test_risk_shuffles_no_row_for_each_day(spark):
    trades = [trade(f"p{i}", f"{i + 1:02d} 10:00:00", None, price=100.0 - i) for i in range(20)]
    trades += [trade(f"u{i}", "20 09:00:00", f"u{i}", price=None) for i in range(10)]
    found = holdings.value_at_risk(spark.createDataFrame(trades, TRADE), spark.createDataFrame([], TRANSFER), dt.date(2024, 5, 20), days=19)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode(changes" not in plan
    assert [r["var_99_usd"] for r in found.collect()] == [pytest.approx(81 * (1 - 83 / 84))] * 10
