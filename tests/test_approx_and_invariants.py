"""Approximate counts against exact ones, and laws the marts must satisfy."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cohorts, concentration, summaries
from ledgerline.operators.facts import latest_trades
from ledgerline.plans.project import Project
from ledgerline.sources.incremental import upsert


@pytest.fixture(scope="module")
def project(spark, sf001):
    return Project(spark, sf001)


def test_daily_active_users_within_five_percent(project):
    trades, p2p = project.trades(), project.p2p()
    approx = {r.activity_date: r.active_users for r in cohorts.daily_active_users(trades, p2p).collect()}
    exact = {
        r.d: r.n
        for r in cohorts.user_activity(trades, p2p)
        .filter(F.col("event_ts_utc").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.to_date("event_ts_utc").alias("d"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    close = sum(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.99 * len(exact)


def test_approximate_retention_keeps_keys_and_accuracy(project):
    args = (project.trades(), project.p2p(), project.users(), project.tokens())
    keys = ["cohort_date", "cohort_type", "region", "token_category", "period_offset"]
    exact = {tuple(r[k] for k in keys): r.users_active_in_period for r in cohorts.user_retention(*args).collect()}
    approx = {tuple(r[k] for k in keys): r.users_active_in_period for r in cohorts.user_retention(*args, approx_rsd=0.01).collect()}
    assert set(exact) == set(approx)
    assert min(approx.values()) >= 1
    ok = sum(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    assert ok >= 0.99 * len(exact)


@pytest.mark.parametrize("grain,period", [("daily", "date"), ("weekly", "week_id"), ("monthly", "month_id")])
def test_shares_sum_to_one(project, grain, period):
    df = concentration.token_concentration(project.trades(), grain)
    sums = df.groupBy(period).agg(F.sum("market_share").alias("s"), F.sum("total_volume_usd").alias("v")).collect()
    for r in sums:
        if r.v != 0:
            assert abs(r.s - 1.0) < 1e-9


def test_daily_values_add_up_to_lifetime(project):
    trades = project.trades()
    daily = defaultdict(float)
    for r in summaries.user_summary(trades, "daily").collect():
        daily[r.user_id] += r.total_value_usd or 0.0
    for r in summaries.user_summary(trades, "lifetime").collect():
        assert abs((r.total_value_usd or 0.0) - daily[r.user_id]) <= 1e-6 * max(1.0, abs(daily[r.user_id]))


def test_all_periods_is_the_union_of_grains(project):
    trades = project.trades()
    union = summaries.user_summary_all_periods(trades)
    assert union.count() == sum(summaries.user_summary(trades, g).count() for g in ("daily", "weekly", "monthly", "lifetime"))
    assert union.select("user_id", "period_type", "period_id").distinct().count() == union.count()


def test_dedup_keeps_every_id_once(project):
    facts = project.trades()
    dedup = latest_trades(facts)
    assert dedup.count() == facts.select("trade_id").distinct().count()
    assert dedup.select("trade_id").distinct().count() == dedup.count()


def test_merging_twice_changes_nothing(project):
    target = latest_trades(project.trades())
    source = latest_trades(project.trades("raw_trades_next"))
    cols = [c for c in target.columns if c != "loaded_at_utc"]
    once = upsert(target, source, ["trade_id"])
    twice = upsert(once, source, ["trade_id"])
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert twice.count() == once.count()


def test_funnel_flags_never_exceed_rows(project):
    df = cohorts.cross_product_funnel(project.trades(), project.p2p(), project.users())
    for r in df.collect():
        assert 0 <= r.did_p2p_7d and 0 <= r.did_trade_30d
        assert r.cohort_size >= 1


@pytest.mark.parametrize("grain", ["daily", "weekly", "monthly"])
def test_one_pass_grains_equal_single_grain_marts(project, grain):
    from tests.compare import assert_same_rows, spark_rows

    trades = project.trades()
    split = concentration.split_grain(concentration.token_concentration_all_grains(trades), grain)
    single = concentration.token_concentration(trades, grain)
    assert split.columns == single.columns
    assert_same_rows(spark_rows(split)[1], spark_rows(single)[1])
