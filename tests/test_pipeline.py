"""The scheduled project run: first build, then the next loads merged in."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cohorts, concentration, quality, summaries
from ledgerline.operators.facts import latest_trades, latest_transfers
from ledgerline.plans import jobs, pipeline
from ledgerline.plans.project import Project
from ledgerline.sources.store import TableStore
from tests.compare import LOAD_TIME_COLUMNS, assert_same_rows, spark_rows

AS_OF = dt.datetime(2025, 7, 1)


def _same(a, b):
    cols = [c for c in a.columns if c not in LOAD_TIME_COLUMNS]
    assert_same_rows(spark_rows(a.select(*cols))[1], spark_rows(b.select(*cols))[1])


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


def test_full_refresh_stores_every_table(spark, sf0001, warehouse):
    summary = {r.table_name: r.rows for r in pipeline.full_refresh_run(spark, sf0001, warehouse, AS_OF).collect()}
    assert set(summary) == {"fact_trades", "fact_p2p", *pipeline.MARTS}
    p = Project(spark, sf0001, warehouse)
    _same(p.store.read("fact_trades"), latest_trades(p.trades()))
    _same(p.store.read("token_concentration_weekly"), concentration.token_concentration(latest_trades(p.trades()), "weekly"))
    _same(p.store.read("user_summary_lifetime"), summaries.user_summary(latest_trades(p.trades()), "lifetime"))
    assert {r.view for r in spark.sql("SHOW VIEWS").select(F.col("viewName").alias("view")).collect()} >= {
        "stg_trades", "stg_p2p", "stg_users", "stg_tokens"
    }


def test_incremental_run_merges_next_loads(spark, sf0001, warehouse):
    p = Project(spark, sf0001, warehouse)
    before = {n: p.store.read(n).cache() for n in pipeline.HIGH_WATER_MARKS}
    marks = {n: before[n].agg(F.max(c)).collect()[0][0] for n, c in pipeline.HIGH_WATER_MARKS.items()}
    pipeline.incremental_run(spark, sf0001, warehouse, AS_OF)
    _same(p.store.read("fact_trades"), jobs.merge_fact_trades_next(spark, sf0001))
    _same(p.store.read("fact_p2p"), jobs.merge_fact_p2p_next(spark, sf0001))
    for name, column in pipeline.HIGH_WATER_MARKS.items():
        older = before[name].filter(F.col(column) < marks[name])
        cols = [c for c in older.columns if c not in LOAD_TIME_COLUMNS]
        # Rows dated before the stored latest date keep their first values (NULLs compare equal).
        assert older.select(*cols).exceptAll(p.store.read(name).select(*cols)).count() == 0


def test_incremental_run_twice_changes_nothing(spark, sf0001, warehouse):
    p = Project(spark, sf0001, warehouse)
    first = {n: p.store.read(n).cache() for n in ("fact_trades", *pipeline.MARTS)}
    for df in first.values():
        df.count()
    pipeline.incremental_run(spark, sf0001, warehouse, AS_OF)
    for name, df in first.items():
        _same(p.store.read(name), df)


def test_full_refresh_of_the_incremental_run_is_a_clean_rebuild(spark, sf0001, warehouse):
    pipeline.incremental_run(spark, sf0001, warehouse, AS_OF, full_refresh=True)
    p = Project(spark, sf0001, warehouse)
    trades, transfers, users = p.store.read("fact_trades"), p.store.read("fact_p2p"), p.users()
    _same(p.store.read("user_retention"), cohorts.user_retention(trades, transfers, users, p.tokens()))
    _same(p.store.read("cross_product_funnel"), cohorts.cross_product_funnel(trades, transfers, users))
    _same(p.store.read("user_summary_daily"), summaries.user_summary(trades, "daily"))
    _same(p.store.read("data_quality_check").filter("check_name = 'failed_trades'"), quality.data_quality_report(trades, transfers, AS_OF).filter("check_name = 'failed_trades'"))


@pytest.fixture(scope="module")
def first_loads(spark, sf0001, tmp_path_factory):
    return Project(spark, sf0001, str(tmp_path_factory.mktemp("loads"))).store_first_loads()


def test_a_stored_load_keeps_every_row_and_one_for_each_id(spark, sf0001, first_loads):
    p = Project(spark, sf0001)
    for load, typed, latest in zip(first_loads, (p.trades(), p.p2p()), (latest_trades, latest_transfers)):
        _same(load.rows(), typed)
        _same(load.facts, latest(typed))
        assert not load.repeats.isEmpty() and load.repeats.count() < typed.count() / 10


def test_summaries_of_days_count_repeated_trades_once_in_each_period(spark, first_loads):
    trades = first_loads[0]
    _same(summaries.summaries_of_days(trades.rows(), trades.repeats), summaries.user_summary_all_periods(trades.rows()))
    times = ["2024-05-01 10:00", "2024-05-01 12:00", "2024-05-02 10:00", "2024-05-07 10:00", "2024-06-01 10:00", None, None]
    rows = [("t", "u", 1.0, "SUCCESS", time and dt.datetime.fromisoformat(time)) for time in times]
    copies = spark.createDataFrame(rows, "trade_id string, user_id string, trade_value_usd double, status string, event_ts_utc timestamp_ntz")
    found = summaries.summaries_of_days(copies, copies)
    assert {r["total_trades"] for r in found.collect()} == {1}
    _same(found, summaries.user_summary_all_periods(copies))


def test_a_merge_computes_its_rows_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(None, 1), ("a", 1), ("b", 1)], "k string, v int"), "t")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    fresh = spark.createDataFrame([(None, 2), ("b", 2), ("c", 2)], "k string, v int").mapInArrow(count, "k string, v int")
    merged = store.merge(fresh, "t", ["k"])
    assert {tuple(r) for r in merged.collect()} == {(None, 2), ("a", 1), ("b", 2), ("c", 2)} and merged.count() == 4
    assert seen.value == 3
