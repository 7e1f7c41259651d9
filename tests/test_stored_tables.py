"""Merges by month, snapshot history, table comparison, quarantine, and one warehouse over several runs."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.comparison import table_drift
from ledgerline.operators.history import apply_load, first_snapshot
from ledgerline.plans import jobs, warehouse_jobs
from ledgerline.plans.project import Project
from ledgerline.sources.monthly import MonthlyTable
from ledgerline.sources.store import TableStore
from tests.compare import assert_same_rows, spark_rows

COLUMNS = "id string, month_id string, v int"


@pytest.fixture
def monthly(spark, tmp_path):
    table = MonthlyTable(spark, f"{tmp_path}/fact")
    table.replace(spark.createDataFrame([("a", "2024-01", 1), ("b", "2024-02", 1), ("c", "2024-03", 1), ("d", None, 1), ("e", "2024-02", 1)], COLUMNS))
    return table


def rows(df):
    return sorted((r["id"], r["month_id"] or "", r["v"]) for r in df.collect())


def test_a_merge_leaves_untouched_months_alone(spark, monthly):
    before = monthly.folders()
    load = spark.createDataFrame([("b", "2024-02", 2), ("e", "2024-05", 2), ("d", "2024-05", 2), ("n", "2024-02", 2)], COLUMNS)
    report = {r["month_id"]: tuple(r)[1:] for r in monthly.merge(load, "id").collect()}
    assert report == {
        None: (1, 0, 0, 0, 0, 1, True),
        "2024-01": (1, 1, 0, 0, 0, 0, False),
        "2024-02": (2, 2, 1, 1, 0, 1, True),
        "2024-03": (1, 1, 0, 0, 0, 0, False),
        "2024-05": (0, 2, 0, 0, 2, 0, True),
    }
    after = monthly.folders()
    assert {m: after[m] == before.get(m) for m in after} == {"2024-01": True, "2024-02": False, "2024-03": True, "2024-05": False}
    expected = [("a", "2024-01", 1), ("b", "2024-02", 2), ("c", "2024-03", 1), ("d", "2024-05", 2), ("e", "2024-05", 2), ("n", "2024-02", 2)]
    assert rows(monthly.read()) == expected
    assert monthly.remove_unused() == sorted([before[None], before["2024-02"]]) and rows(monthly.read()) == expected
    assert monthly.remove_unused() == []


@pytest.mark.parametrize("stop_at", ["_write", "_commit"])
def test_a_merge_stopped_on_the_way_leaves_the_old_table_whole(spark, monthly, monkeypatch, stop_at):
    load = spark.createDataFrame([("b", "2024-01", 2), ("x", "2024-09", 2)], COLUMNS)
    old, whole = rows(monthly.read()), getattr(MonthlyTable, stop_at)

    def stopped(self, *args):
        if stop_at == "_write":
            whole(self, *args)  # the files are there, but nobody commits them
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(MonthlyTable, stop_at, stopped)
        with pytest.raises(KeyboardInterrupt):
            monthly.merge(load, "id")
    again = MonthlyTable(spark, monthly.path)
    assert rows(again.read()) == old
    again.merge(load, "id")
    assert rows(again.read()) == sorted([r for r in old if r[0] != "b"] + [("b", "2024-01", 2), ("x", "2024-09", 2)])
    assert again.remove_unused() == []  # it has replaced nothing that it wrote itself


def test_an_empty_table_and_an_empty_load(spark, tmp_path):
    table, nothing = MonthlyTable(spark, f"{tmp_path}/fact"), spark.createDataFrame([], COLUMNS)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(nothing).count() == 0 and table.merge(nothing, "id").count() == 0
    assert table.merge(spark.createDataFrame([("a", None, 1)], COLUMNS), "id").count() == 1


def test_history_opens_and_closes_versions(spark):
    load = lambda *r: spark.createDataFrame(r, "id string, status string, note string")
    history = first_snapshot(load(("same", "A", "1"), ("new", "A", "1"), ("null", None, "1"), ("gone", "A", "1"), ("to null", "A", "1")))
    second = load(("same", "A", "2"), ("new", "B", "2"), ("null", None, "2"), ("to null", None, "2"), ("fresh", "C", "2"))
    once = apply_load(history, second, "id", ["status"], 2)
    expected = {
        ("same", "A", "1", 1, None, True), ("new", "A", "1", 1, 2, False), ("new", "B", "2", 2, None, True), ("null", None, "1", 1, None, True),
        ("gone", "A", "1", 1, None, True), ("to null", "A", "1", 1, 2, False), ("to null", None, "2", 2, None, True), ("fresh", "C", "2", 2, None, True),
    }
    assert {tuple(r) for r in once.collect()} == expected and once.count() == len(expected)
    assert {tuple(r) for r in apply_load(once, second, "id", ["status"], 2).collect()} == expected


def test_drift_counts_each_kind_of_difference(spark):
    columns = "k string, day int, x double, s string, loaded_at int"
    stored = [(None, 1, 1.0, "a", 1), ("a", 1, 1.0, "a", 1), ("a", 2, None, None, 1), ("b", 1, 1.0, "a", 1), ("c", 1, float("nan"), "a", 1), ("d", 1, 1.0, "a", 1)]
    rebuilt = [(None, 1, 1.0000001, "a", 2), ("a", 1, 1.00001, "a", 2), ("a", 2, None, None, 2), ("b", 1, None, "a", 2), ("c", 1, float("nan"), "a", 2), ("e", 1, 1.0, "a", 2), ("f", 1, 1.0, "a", 2)]
    found = table_drift(spark.createDataFrame(stored, columns), spark.createDataFrame(rebuilt, columns), ["k", "day"], ["loaded_at"]).first()
    assert tuple(found) == (6, 7, 2, 1, 2)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_usable_and_quarantined_rows_are_the_raw_rows(spark, request, tmp_path, tables):
    location = request.getfixturevalue(tables)
    quarantined = warehouse_jobs.trade_quarantine(spark, location, f"{tmp_path}")
    raw = Project(spark, location, f"{tmp_path}").raw("raw_trades")
    usable = TableStore(spark, f"{tmp_path}").read("usable_trades")
    together = usable.union(quarantined.select(raw.columns))
    assert together.exceptAll(raw).isEmpty() and raw.exceptAll(together).isEmpty()
    assert quarantined.where(F.size("reasons") == 0).isEmpty() and not usable.isEmpty()


def test_every_fault_is_named_in_order(spark, tmp_path):
    columns = "trade_id, user_id, token_id, side, price_usd, quantity, status, trade_created_time, trade_updated_time".replace(",", " string,") + " string"
    trades = [
        (None, "nobody", "T", "buy", "1,0", "x", "REJECTED", "31/12/2024 10:00", None),
        ("1", None, None, None, "0", "-inf", None, "2024-05-01 10:00:00", None),
        ("2", "u", None, None, "1", None, " filled ", "2024-05-01T10:00:00+07:00\n", None),
        ("2", "U", None, None, "1", "1", "", "2024-05-01T10:00:00Z", None),
    ]
    spark.createDataFrame(trades, columns).write.parquet(f"{tmp_path}/raw_trades.parquet")
    spark.createDataFrame([("u", "ID", None), ("u", "TH", None), (None, None, None)], "user_id string, region string, signup_date string").write.parquet(f"{tmp_path}/raw_users.parquet")
    found = warehouse_jobs.trade_quarantine(spark, str(tmp_path)).collect()
    assert sorted((r["trade_id"] or "", r["user_id"], r["reasons"]) for r in found) == [
        ("", "nobody", ["missing_trade_id", "unknown_user", "invalid_status", "bad_price", "bad_quantity", "bad_created_time"]),
        ("2", "U", ["unknown_user", "invalid_status"]),
        ("2", "u", ["bad_quantity", "bad_created_time"]),
    ]


def test_one_warehouse_through_three_runs(spark, sf0001, tmp_path):
    counts = {(r["run"], r["table_name"]): r["n_rows"] for r in warehouse_jobs.warehouse_lifecycle(spark, sf0001, str(tmp_path)).collect()}
    assert len(counts) == 36
    names = {name for _, name in counts}
    assert {n: counts["first_build", n] for n in names} == {n: counts["full_refresh", n] for n in names}
    for name in ("user_retention", "cross_product_funnel", "token_concentration_weekly", "user_summary_daily", "data_quality_report"):
        assert counts["first_build", name] == getattr(jobs, name)(spark, sf0001).count()
        assert counts["next_load", name] == getattr(jobs, f"{name}_incremental")(spark, sf0001).count()
    assert counts["next_load", "fact_trades"] == jobs.merge_fact_trades_next(spark, sf0001).count()


def test_drift_obeys_its_laws(spark, sf0001):
    found = {r["mart"]: r for r in warehouse_jobs.mart_drift_report(spark, sf0001).collect()}
    assert len(found) == 10
    for name, r in found.items():
        assert r["stored_rows"] - r["surplus_rows"] == r["rebuilt_rows"] - r["missing_rows"]
        if name.startswith(("token_", "user_summary")):
            assert r["missing_rows"] == r["changed_rows"] == 0
    assert found["user_retention"]["missing_rows"] > 0


def test_an_incremental_job_goes_on_in_its_warehouse(spark, sf0001, tmp_path):
    warehouse = str(tmp_path)
    first = jobs.user_retention(spark, sf0001, warehouse)
    built = jobs.user_retention_incremental(spark, sf0001, warehouse)
    assert_same_rows(spark_rows(built)[1], spark_rows(jobs.user_retention_incremental(spark, sf0001))[1])
    assert not first.isEmpty() and len(TableStore(spark, warehouse).committed_versions("user_retention")) == 2
    again = jobs.user_retention_incremental(spark, sf0001, warehouse)
    assert_same_rows(spark_rows(again)[1], spark_rows(built)[1])
