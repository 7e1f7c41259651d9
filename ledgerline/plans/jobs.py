"""Named jobs over a folder of raw landing tables.

Every job takes ``(spark, location)``, where ``location`` holds ``raw_trades``,
``raw_trades_next``, ``raw_p2p_transfers``, ``raw_p2p_transfers_next``, ``raw_users`` and
``raw_tokens``, and returns a DataFrame. Jobs that store tables return the stored rows, read back from
storage. Those that take a ``warehouse`` keep their tables there from run to run: a fact build replaces the
earlier fact, a mart is merged into the stored one on its keys, and an ``*_incremental`` job merges the next loads
into what is stored, building only what isn't there yet. Without one, and in the other jobs, tables
go to a fresh folder under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
import time
import uuid

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import assertions, cohorts, concentration, quality, summaries
from ledgerline.operators.facts import latest_trades, latest_transfers
from ledgerline.plans.project import Project, build_concurrently
from ledgerline.sources.incremental import since_high_water_mark
from ledgerline.sources.raw import publish_view

# Snapshot time of the registered quality-report jobs: the first instant after the landing
# tables' activity period (2024-01-01 to 2025-06-30 UTC).
REPORT_AS_OF = dt.datetime(2025, 7, 1)


# Staging views


def stg_trades(spark: SparkSession, location: str) -> DataFrame:
    """Staged trades, published as the view ``stg_trades``."""
    return publish_view(Project(spark, location).staged_trades(), "stg_trades")


def stg_p2p(spark: SparkSession, location: str) -> DataFrame:
    """Staged transfers, published as the view ``stg_p2p``."""
    return publish_view(Project(spark, location).staged_p2p(), "stg_p2p")


def stg_users(spark: SparkSession, location: str) -> DataFrame:
    """Staged users, published as the view ``stg_users``."""
    return publish_view(Project(spark, location).users(), "stg_users")


def stg_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Staged tokens, published as the view ``stg_tokens``."""
    return publish_view(Project(spark, location).tokens(), "stg_tokens")


# Facts


def build_fact_trades(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """First build of the trade fact: clean and type raw trades, store, replacing any earlier one."""
    p = Project(spark, location, warehouse)
    return p.write(p.trades(), "fact_trades")


def build_fact_p2p(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """First build of the transfer fact: type raw transfers and store."""
    p = Project(spark, location, warehouse)
    return p.write(p.p2p(), "fact_p2p")


def dedup_fact_trades(spark: SparkSession, location: str) -> DataFrame:
    """Trade fact with one row per id, the latest version winning."""
    return latest_trades(Project(spark, location).trades())


def dedup_fact_p2p(spark: SparkSession, location: str) -> DataFrame:
    """Transfer fact with one row per id, the latest version winning."""
    return latest_transfers(Project(spark, location).p2p())


def merge_fact_trades_next(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the next trade load on ``trade_id`` into the stored fact, which the first load starts if there is none."""
    p = Project(spark, location, warehouse)
    if not p.store.exists("fact_trades"):
        p.store_first_trades()
    return p.merge_next_trades()


def merge_fact_p2p_next(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the next transfer load on ``transfer_id`` into the stored fact, which the first load starts if there is none."""
    p = Project(spark, location, warehouse)
    if not p.store.exists("fact_p2p"):
        p.store_first_transfers()
    return p.merge_next_transfers()


def restart_fact_trades_merge(spark: SparkSession, location: str, stop_after_seconds: float = 0.0) -> DataFrame:
    """Recovery drill for the trade merge: cancel a running merge, then run it again.

    The first attempt runs under its own job group and is cancelled once one of its Spark jobs is running and
    ``stop_after_seconds`` have passed, as losing the Spark driver would stop it. The store then still serves a
    complete version, and the second attempt finishes the load; merging is idempotent, so the stored table
    equals one uninterrupted merge whichever point was reached. An attempt that fails without being cancelled
    raises its error.
    """
    p = Project(spark, location)
    p.store_first_trades()
    sc = spark.sparkContext
    group = f"ledgerline-merge-{uuid.uuid4().hex[:8]}"
    errors: list[Exception] = []

    def attempt() -> None:
        sc.setJobGroup(group, "trade merge, first attempt", interruptOnCancel=True)
        try:
            p.merge_next_trades()
        except Exception as error:
            errors.append(error)

    worker = InheritableThread(target=attempt)
    started = time.monotonic()
    worker.start()
    cancelled = False
    while worker.is_alive() and not cancelled:
        if time.monotonic() - started >= stop_after_seconds and sc.statusTracker().getActiveJobsIds() and sc.statusTracker().getJobIdsForGroup(group):
            sc.cancelJobGroup(group)
            cancelled = True
        time.sleep(0.05)
    worker.join()
    if errors and not (cancelled and "cancel" in str(errors[0]).lower()):
        raise errors[0]
    return p.merge_next_trades()


# Token concentration


def _concentration(spark: SparkSession, location: str, grain: str, warehouse: str | None) -> DataFrame:
    p = Project(spark, location, warehouse)
    return p.merge(concentration.token_concentration(p.trades(), grain), f"token_concentration_{grain}")


def token_concentration_daily(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """USD volume and market share per token and UTC day, merged into the stored mart."""
    return _concentration(spark, location, "daily", warehouse)


def token_concentration_weekly(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """USD volume and market share per token and ISO week, merged into the stored mart."""
    return _concentration(spark, location, "weekly", warehouse)


def token_concentration_monthly(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """USD volume and market share per token and month, merged into the stored mart."""
    return _concentration(spark, location, "monthly", warehouse)


def _first_loads_then_next(p: Project, mart: str, build: Callable[[], DataFrame], transfers: bool = False) -> dict[str, DataFrame]:
    """Merge the next loads into the stored facts; the first loads build the mart and the facts that aren't stored yet."""
    first = {mart: lambda: p.merge(build(), mart), "fact_trades": p.store_first_trades}
    nxt = {"fact_trades": p.merge_next_trades}
    if transfers:
        first["fact_p2p"] = p.store_first_transfers
        nxt["fact_p2p"] = p.merge_next_transfers
    build_concurrently({name: step for name, step in first.items() if not p.store.exists(name)})
    return {"target": p.store.read(mart), **build_concurrently(nxt)}


def _concentration_incremental(spark: SparkSession, location: str, grain: str, warehouse: str | None) -> DataFrame:
    p = Project(spark, location, warehouse)
    name = f"token_concentration_{grain}"
    built = _first_loads_then_next(p, name, lambda: concentration.token_concentration(p.trades(), grain))
    return p.merge(concentration.token_concentration(built["fact_trades"], grain), name)


def token_concentration_daily_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Daily concentration after the next trade load, recomputed and merged on date and token."""
    return _concentration_incremental(spark, location, "daily", warehouse)


def token_concentration_weekly_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Weekly concentration after the next trade load, merged on week and token."""
    return _concentration_incremental(spark, location, "weekly", warehouse)


def token_concentration_monthly_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Monthly concentration after the next trade load, merged on month and token."""
    return _concentration_incremental(spark, location, "monthly", warehouse)


def token_concentration_index_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per day: traded token count, leading token's share and Herfindahl index of shares."""
    p = Project(spark, location)
    return concentration.concentration_index(concentration.token_concentration(p.trades(), "daily"), "date")


def token_concentration_index_weekly(spark: SparkSession, location: str) -> DataFrame:
    """Per ISO week: traded token count, leading token's share and Herfindahl index of shares."""
    p = Project(spark, location)
    return concentration.concentration_index(concentration.token_concentration(p.trades(), "weekly"), "week_id")


def token_concentration_index_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Per month: traded token count, leading token's share and Herfindahl index of shares."""
    p = Project(spark, location)
    return concentration.concentration_index(concentration.token_concentration(p.trades(), "monthly"), "month_id")


# User summaries


def _summary(spark: SparkSession, location: str, grain: str, warehouse: str | None) -> DataFrame:
    p = Project(spark, location, warehouse)
    return p.merge(summaries.user_summary(p.trades(), grain), f"user_summary_{grain}")


def user_summary_daily(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Per user and UTC day: distinct trades, total and mean value, SUCCESS count; stored."""
    return _summary(spark, location, "daily", warehouse)


def user_summary_weekly(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Per user and ISO week; stored."""
    return _summary(spark, location, "weekly", warehouse)


def user_summary_monthly(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Per user and month; stored."""
    return _summary(spark, location, "monthly", warehouse)


def user_summary_lifetime(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Per user over all time; stored."""
    return _summary(spark, location, "lifetime", warehouse)


def user_summary_lifetime_filled(spark: SparkSession, location: str) -> DataFrame:
    """Lifetime summary counting FILLED trades as successful."""
    return summaries.user_summary(Project(spark, location).trades(), "lifetime", success_status="FILLED")


def user_summary_all_periods(spark: SparkSession, location: str) -> DataFrame:
    """All four summary grains in one table, from one scan of the trades."""
    return summaries.user_summary_all_periods(Project(spark, location).trades())


def _summary_incremental(spark: SparkSession, location: str, grain: str, warehouse: str | None) -> DataFrame:
    p = Project(spark, location, warehouse)
    name = f"user_summary_{grain}"
    built = _first_loads_then_next(p, name, lambda: summaries.user_summary(p.trades(), grain))
    return p.merge(summaries.user_summary(built["fact_trades"], grain), name)


def user_summary_daily_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Daily user summary after the next trade load, merged on its key."""
    return _summary_incremental(spark, location, "daily", warehouse)


def user_summary_weekly_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Weekly user summary after the next trade load, merged on its key."""
    return _summary_incremental(spark, location, "weekly", warehouse)


def user_summary_monthly_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Monthly user summary after the next trade load, merged on its key."""
    return _summary_incremental(spark, location, "monthly", warehouse)


def user_summary_lifetime_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Lifetime user summary after the next trade load, merged on its key."""
    return _summary_incremental(spark, location, "lifetime", warehouse)


# Cohorts, retention and funnel


def first_activity(spark: SparkSession, location: str) -> DataFrame:
    """Each user's first transfer sent and first trade."""
    p = Project(spark, location)
    return cohorts.first_activity(p.trades(), p.p2p())


def retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Retention cohort of each registered active user."""
    p = Project(spark, location)
    return cohorts.retention_cohorts(cohorts.first_activity(p.trades(), p.p2p()), p.users())


def funnel_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Funnel cohort of each registered user, dated by the first transfer when there is one."""
    p = Project(spark, location)
    return cohorts.funnel_cohorts(cohorts.first_activity(p.trades(), p.p2p()), p.users())


def activity_events(spark: SparkSession, location: str) -> DataFrame:
    """Trades and sent transfers in one table with product and token category."""
    p = Project(spark, location)
    return cohorts.activity_events(p.trades(), p.p2p(), p.tokens())


def user_retention(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Distinct active users per cohort, region, category and day offset; stored."""
    p = Project(spark, location, warehouse)
    return p.merge(cohorts.user_retention(p.trades(), p.p2p(), p.users(), p.tokens()), "user_retention")


def user_retention_rates(spark: SparkSession, location: str) -> DataFrame:
    """Retention counts with their cohort's size and the share of the cohort active."""
    p = Project(spark, location)
    trades, transfers, users = p.trades(), p.p2p(), p.users()
    retention = cohorts.user_retention(trades, transfers, users, p.tokens())
    return cohorts.retention_rates(retention, cohorts.retention_cohorts(cohorts.first_activity(trades, transfers), users))


def user_retention_approx(spark: SparkSession, location: str) -> DataFrame:
    """Retention counts with HyperLogLog++ distinct users (1% relative standard deviation)."""
    p = Project(spark, location)
    return cohorts.user_retention(p.trades(), p.p2p(), p.users(), p.tokens(), approx_rsd=0.01)


def user_retention_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Retention after the next loads, limited to cohorts on or after the stored latest one."""
    p = Project(spark, location, warehouse)
    built = _first_loads_then_next(
        p, "user_retention", lambda: cohorts.user_retention(p.trades(), p.p2p(), p.users(), p.tokens()), True
    )
    fresh = cohorts.user_retention(built["fact_trades"], built["fact_p2p"], p.users(), p.tokens())
    return p.merge(since_high_water_mark(fresh, built["target"], "cohort_date"), "user_retention")


def cross_product_funnel(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Cohort size, 7-day P2P and 30-day trade adoption, mean days to trade; stored."""
    p = Project(spark, location, warehouse)
    return p.merge(cohorts.cross_product_funnel(p.trades(), p.p2p(), p.users()), "cross_product_funnel")


def cross_product_funnel_first_activity(spark: SparkSession, location: str) -> DataFrame:
    """The funnel with cohorts dated by the earliest activity of either product."""
    p = Project(spark, location)
    return cohorts.cross_product_funnel(p.trades(), p.p2p(), p.users(), anchor="first_activity")


def cross_product_funnel_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """The funnel after the next loads, limited to cohorts on or after the stored latest one."""
    p = Project(spark, location, warehouse)
    built = _first_loads_then_next(
        p, "cross_product_funnel", lambda: cohorts.cross_product_funnel(p.trades(), p.p2p(), p.users()), True
    )
    fresh = cohorts.cross_product_funnel(built["fact_trades"], built["fact_p2p"], p.users())
    return p.merge(since_high_water_mark(fresh, built["target"], "cohort_date"), "cross_product_funnel")


def funnel_conversion_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Cohort-size-weighted P2P and trade adoption per region and cohort type.

    A user counts once per region, and cohorts start at the earliest activity of either product.
    """
    p = Project(spark, location)
    users = p.users().select("user_id", "region").distinct()
    funnel = cohorts.cross_product_funnel(p.trades(), p.p2p(), users, anchor="first_activity")
    return cohorts.funnel_conversion_by_region(funnel)


def daily_active_users_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct users per UTC day trading or sending transfers."""
    p = Project(spark, location)
    return cohorts.daily_active_users(p.trades(), p.p2p())


# Quality checks


def dq_duplicate_trades(spark: SparkSession, location: str) -> DataFrame:
    """Surplus rows of repeated trade ids per day."""
    return quality.duplicate_trades(Project(spark, location).trades(), "surplus")


def dq_duplicate_trades_literal(spark: SparkSession, location: str) -> DataFrame:
    """All trades on each day holding more than one trade."""
    return quality.duplicate_trades(Project(spark, location).trades(), "literal")


def dq_failed_trades(spark: SparkSession, location: str) -> DataFrame:
    """Trades per day whose status is not filled, NULL included."""
    return quality.failed_trades(Project(spark, location).trades())


def dq_high_value_trades(spark: SparkSession, location: str) -> DataFrame:
    """Trades above the approximate 99.9th percentile of the last 30 days' values."""
    return quality.high_value_trades(Project(spark, location).trades(), REPORT_AS_OF)


def dq_high_value_trades_exact(spark: SparkSession, location: str) -> DataFrame:
    """Trades above the exact 99.9th percentile of the last 30 days' values."""
    return quality.high_value_trades(Project(spark, location).trades(), REPORT_AS_OF, exact=True)


def dq_high_p2p_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Transfers above their token's approximate recent 99.9th percentile."""
    return quality.high_p2p_transfers(Project(spark, location).p2p(), REPORT_AS_OF)


def dq_high_p2p_transfers_exact(spark: SparkSession, location: str) -> DataFrame:
    """Transfers above their token's exact recent 99.9th percentile."""
    return quality.high_p2p_transfers(Project(spark, location).p2p(), REPORT_AS_OF, exact=True)


def _typed_once(p: Project) -> tuple[DataFrame, DataFrame]:
    """The columns that the checks read, stored, so that four checks parse the raw text only once."""
    trades = p.trades().select("trade_id", "event_ts_utc", "status", "trade_value_usd")
    return p.write(trades, "checked_trades"), p.write(p.p2p().select("token_id", "event_ts_utc", "amount"), "checked_transfers")


def data_quality_report(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """The four checks in one long table; stored, merged on date and check."""
    p = Project(spark, location, warehouse)
    return p.merge(quality.data_quality_report(*_typed_once(p), REPORT_AS_OF), "data_quality_check")


def data_quality_report_exact(spark: SparkSession, location: str) -> DataFrame:
    """The report with exact percentile thresholds."""
    p = Project(spark, location)
    return quality.data_quality_report(*_typed_once(p), REPORT_AS_OF, exact=True)


def data_quality_report_incremental(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """The report after the next loads, limited to dates on or after the stored latest one."""
    p = Project(spark, location, warehouse)
    built = _first_loads_then_next(
        p, "data_quality_check", lambda: quality.data_quality_report(p.trades(), p.p2p(), REPORT_AS_OF), True
    )
    fresh = quality.data_quality_report(built["fact_trades"], built["fact_p2p"], REPORT_AS_OF)
    return p.merge(since_high_water_mark(fresh, built["target"], "snapshot_date"), "data_quality_check")


# Data assertions


def assert_not_null_staged_trades(spark: SparkSession, location: str) -> DataFrame:
    """Staged trades whose trade_id is NULL."""
    return assertions.not_null(Project(spark, location).staged_trades(), "trade_id")


def assert_unique_staged_trades(spark: SparkSession, location: str) -> DataFrame:
    """Staged trade ids occurring more than once, with counts."""
    return assertions.unique(Project(spark, location).staged_trades(), "trade_id")


def assert_accepted_trade_status(spark: SparkSession, location: str) -> DataFrame:
    """Staged statuses outside FILLED, FAILED, CANCELLED and PENDING, with counts."""
    return assertions.accepted_values(
        Project(spark, location).staged_trades(), "status", assertions.ACCEPTED_TRADE_STATUSES
    )


def assert_not_null_fact_trades(spark: SparkSession, location: str) -> DataFrame:
    """Fact trades whose trade_id is NULL (empty by construction)."""
    facts = Project(spark, location).trades()
    return assertions.not_null(facts, "trade_id").select("trade_id", "user_id", "event_ts_utc")


def assert_trade_user_exists(spark: SparkSession, location: str) -> DataFrame:
    """Fact trades whose user is not registered."""
    p = Project(spark, location)
    return assertions.relationships(p.trades(), "user_id", p.raw("raw_users"), "user_id").select(
        "trade_id", "user_id"
    )


def data_test_run(spark: SparkSession, location: str) -> DataFrame:
    """The five declared data tests with failure counts and pass or fail."""
    p = Project(spark, location)
    return assertions.trade_data_tests(p.staged_trades(), p.trades(), p.raw("raw_users"))


