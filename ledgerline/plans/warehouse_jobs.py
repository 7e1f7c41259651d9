"""Jobs on stored tables: merging by month, snapshot history, one warehouse over several runs, drift and quarantine.

Like the other jobs they take ``(spark, location)``. Their tables go to a fresh folder under the session's shared
folder, or to ``warehouse`` where a job takes one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.times import month_id, run_time
from ledgerline.operators.comparison import table_drift
from ledgerline.operators.facts import latest_trades
from ledgerline.operators.history import apply_load, first_snapshot
from ledgerline.operators.quarantine import with_faults
from ledgerline.plans.jobs import REPORT_AS_OF
from ledgerline.plans.pipeline import HIGH_WATER_MARKS, MARTS, compute_marts
from ledgerline.plans.project import KEYS, TRADES, TRADES_NEXT, Project, build_concurrently
from ledgerline.sources.incremental import since_high_water_mark
from ledgerline.sources.monthly import MonthlyTable

LOAD_TIMES = ("loaded_at", "loaded_at_utc")
# The stored quality mart goes by another name in reports.
REPORTED = {"data_quality_check": "data_quality_report"}


def trade_merge_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Merge the next trade load into a fact stored by month; one row for each month says what changed in it.

    Months that the load doesn't touch keep their files. Files that the merge replaced are removed afterwards.
    """
    p = Project(spark, location)
    dated = lambda table: latest_trades(p.trades(table, run_time())).withColumn("month_id", month_id(F.to_date("event_ts_utc")))
    table = MonthlyTable(spark, p.store.table_folder("fact_trades_by_month"))
    table.replace(dated(TRADES))
    report = table.merge(p.write(dated(TRADES_NEXT), "next_trades"), "trade_id")
    table.remove_unused()
    return report


def trade_status_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each trade's status over both loads, and which one is current."""
    p = Project(spark, location)
    load = lambda table: latest_trades(p.trades(table)).select("trade_id", "status", "trade_updated_ts_utc")
    history = p.write(first_snapshot(load(TRADES)), "trade_status")
    return p.write(apply_load(history, load(TRADES_NEXT), "trade_id", ["status"], number=2), "trade_status")


def trade_quarantine(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Raw trades that can't be used, with every reason; the usable ones become the table ``usable_trades``.

    Both tables come from one tagged copy of the load, so that together they are exactly its rows.
    """
    p = Project(spark, location, warehouse)
    raw = p.raw(TRADES)
    tagged = p.store.write(with_faults(raw, p.raw("raw_users")).withColumn("usable", (F.size("reasons") == 0).cast("int")), "tagged_trades", ["usable"])
    p.write(tagged.where("usable = 1").select(raw.columns), "usable_trades")
    return p.write(tagged.where("usable = 0").select(*raw.columns, "reasons"), "quarantined_trades")


def first_build(p: Project, exact: bool = False) -> None:
    """Store both facts and all marts from the first loads alone, replacing whatever is stored.

    Facts have one row for each id; the marts see repeated rows too.
    """
    stored, sent = p.store_first_loads()
    trades, transfers = stored.rows(), sent.rows()
    tables = compute_marts(p, trades, transfers, trades, transfers, REPORT_AS_OF, exact, stored.repeats, stored.repeats)
    build_concurrently({name: (lambda n=name, t=table: p.write(t, n)) for name, table in tables.items()})


def next_load(p: Project, exact: bool = False) -> dict[str, DataFrame]:
    """Merge the next loads into the stored facts and marts; returns the marts as a full rebuild would have them."""
    facts = build_concurrently({"trades": p.merge_next_trades, "transfers": p.merge_next_transfers})
    trades, transfers = facts["trades"], facts["transfers"]
    # Merged facts have one row for each id.
    rebuilt = compute_marts(p, trades, transfers, trades, transfers, REPORT_AS_OF, exact, raw_repeats=trades.limit(0))
    # The other marts are parts of tables that are stored already.
    rebuilt |= build_concurrently({n: (lambda n=n: p.write(rebuilt[n], f"rebuilt_{n}")) for n in HIGH_WATER_MARKS})

    def merge(name: str) -> DataFrame:
        fresh = rebuilt[name]
        if name in HIGH_WATER_MARKS:
            fresh = since_high_water_mark(fresh, p.store.read(name), HIGH_WATER_MARKS[name])
        return p.merge(fresh, name)

    build_concurrently({name: (lambda n=name: merge(n)) for name in MARTS})
    return rebuilt


def warehouse_lifecycle(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """The rows of every stored table after a first build, after the next load, and after a full refresh."""
    p = Project(spark, location, warehouse)
    counts = []
    for run, step in (("first_build", first_build), ("next_load", next_load), ("full_refresh", first_build)):
        step(p)
        for name in ("fact_trades", "fact_p2p", *MARTS):
            # The version read here stays as it is when the next run writes another.
            rows = p.store.read(name).agg(F.count("*").alias("n_rows"))
            counts.append(rows.select(F.lit(run).alias("run"), F.lit(REPORTED.get(name, name)).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def mart_drift_report(spark: SparkSession, location: str) -> DataFrame:
    """How far each mart that merges keep has drifted from a full rebuild over the same facts."""
    p = Project(spark, location)
    first_build(p, exact=True)
    rebuilt = next_load(p, exact=True)
    reports = [
        table_drift(p.store.read(name), rebuilt[name], KEYS[name], LOAD_TIMES).select(F.lit(REPORTED.get(name, name)).alias("mart"), "*")
        for name in MARTS
    ]
    return reduce(DataFrame.unionByName, reports)
