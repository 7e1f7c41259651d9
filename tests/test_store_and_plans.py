"""The versioned store survives interrupted writes; plans stay on the JVM and avoid Cartesian products."""

import pytest

from ledgerline.operators import cohorts, concentration, quality, summaries
from ledgerline.plans import jobs
from ledgerline.plans.project import Project
from ledgerline.sources.store import TableStore, new_run_folder
from ledgerline.plans.jobs import REPORT_AS_OF


def test_uncommitted_version_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([(1,), (2,)], "x int")
    store.write(first, "t")
    # A write that stopped before its commit marker: data files exist, no marker.
    spark.createDataFrame([(9,)], "x int").write.parquet(str(tmp_path / "store" / "t" / "v000000000099-dead0000"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.write(spark.createDataFrame([(3,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [3]
    assert len(store.committed_versions("t")) == 2


def test_empty_table_round_trips(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(spark.createDataFrame([], "k string, v double"), "empty")
    back = store.read("empty")
    assert back.count() == 0 and back.columns == ["k", "v"]


def test_restarted_merge_equals_one_merge(spark, sf0001):
    cols = [c for c in jobs.merge_fact_trades_next(spark, sf0001).columns if c != "loaded_at_utc"]
    once = jobs.merge_fact_trades_next(spark, sf0001).select(*cols)
    restarted = jobs.restart_fact_trades_merge(spark, sf0001).select(*cols)
    assert once.count() == restarted.count()
    assert once.exceptAll(restarted).count() == 0 and restarted.exceptAll(once).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def project(spark, sf0001):
    return Project(spark, sf0001)


def _frames(p):
    trades, p2p = p.trades(), p.p2p()
    return {
        "concentration": concentration.token_concentration(trades, "weekly"),
        "summary": summaries.user_summary_all_periods(trades),
        "retention": cohorts.user_retention(trades, p2p, p.users(), p.tokens()),
        "funnel": cohorts.cross_product_funnel(trades, p2p, p.users()),
        "report": quality.data_quality_report(trades, p2p, REPORT_AS_OF),
    }


@pytest.mark.parametrize("name", ["concentration", "summary", "retention", "funnel", "report"])
def test_plans_have_no_python_or_cartesian_operators(project, name):
    plan = _plan(_frames(project)[name])
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


@pytest.mark.parametrize("name", ["retention", "funnel"])
def test_events_are_brought_together_by_user_in_one_shuffle(project, name):
    shuffles = [line for line in _plan(_frames(project)[name]).splitlines() if "Exchange hashpartitioning(user_id" in line]
    # The events, and the list of users.
    assert len(shuffles) == 2 and all("_groupingexpression" not in line for line in shuffles)


def test_scans_read_only_needed_columns(project):
    df = concentration.token_concentration(project.trades(), "daily")
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "side" not in schema_line and "user_id" not in schema_line
    assert "PushedFilters: [IsNotNull(trade_id)]" in text


def test_new_run_folders_are_distinct(spark):
    assert new_run_folder(spark, "x") != new_run_folder(spark, "x")


def test_write_table_replaces_and_reads_back(spark, tmp_path):
    from ledgerline.sources import read_table, write_table

    path = str(tmp_path / "tables" / "t")
    write_table(spark.createDataFrame([(1,)], "x int"), path)
    write_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert sorted(r.x for r in read_table(spark, path).collect()) == [2, 3]


def test_a_lasting_warehouse_replaces_facts_and_merges_marts(spark, sf0001, tmp_path):
    warehouse = f"file://{tmp_path}/warehouse"
    for _ in range(2):
        fact = jobs.build_fact_trades(spark, sf0001, warehouse).count()
        mart = jobs.token_concentration_daily(spark, sf0001, warehouse).count()
    assert fact == jobs.build_fact_trades(spark, sf0001).count()
    assert mart == jobs.token_concentration_daily(spark, sf0001).count()
    assert len(TableStore(spark, warehouse).committed_versions("fact_trades")) == 2
