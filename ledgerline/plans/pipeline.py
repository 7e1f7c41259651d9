"""The scheduled project run: staging views, both facts and all ten marts in dependency order.

``full_refresh_run`` builds everything from the first loads. ``incremental_run`` merges the next
loads into the stored facts on their ids, recomputes the marts from the merged facts and merges
them on their keys; the retention, funnel and quality marts keep only rows dated on or after
their stored latest date, so older cohorts and days keep their first values. Facts are read back
from storage before the marts are computed, which cuts the lineage and lets all marts share one
stored scan. Quality checks run on the unmerged facts, where repeated rows are still visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.times import run_time
from ledgerline.operators import cohorts, concentration, quality, summaries
from ledgerline.plans.project import TRADES, TRADES_NEXT, TRANSFERS, TRANSFERS_NEXT, Project, build_concurrently
from ledgerline.sources.incremental import since_high_water_mark
from ledgerline.sources.raw import publish_view

MARTS = (
    "token_concentration_daily",
    "token_concentration_weekly",
    "token_concentration_monthly",
    "user_summary_daily",
    "user_summary_weekly",
    "user_summary_monthly",
    "user_summary_lifetime",
    "user_retention",
    "cross_product_funnel",
    "data_quality_check",
)

# Marts whose incremental runs keep only rows dated on or after their stored latest date.
HIGH_WATER_MARKS = {
    "user_retention": "cohort_date",
    "cross_product_funnel": "cohort_date",
    "data_quality_check": "snapshot_date",
}


def _publish_staging(p: Project, trades_table: str, transfers_table: str) -> None:
    publish_view(p.staged_trades(trades_table), "stg_trades")
    publish_view(p.staged_p2p(transfers_table), "stg_p2p")
    publish_view(p.users(), "stg_users")
    publish_view(p.tokens(), "stg_tokens")


def compute_marts(
    p: Project,
    trades: DataFrame,
    transfers: DataFrame,
    raw_trades: DataFrame,
    raw_p2p: DataFrame,
    as_of: dt.datetime,
    exact: bool = False,
    repeats: DataFrame | None = None,
    raw_repeats: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The ten marts. Concentration and summary grains are each computed in one pass over the
    facts and stored once as a working table; each grain's mart is then a filter of it. Retention and
    the funnel share a working table of active users.

    ``repeats`` has all rows of those ids that ``trades`` holds more than once (none by default), ``raw_repeats`` those
    of ``raw_trades`` (searched for by default)."""
    loaded = run_time()
    users, tokens = p.users(), p.tokens()
    shared = build_concurrently(
        {
            "concentration_all_grains": lambda: p.write(
                concentration.token_concentration_all_grains(trades, loaded_at=loaded), "concentration_all_grains"
            ),
            "user_summary_all_periods": lambda: p.write(
                summaries.summaries_of_days(trades, repeats), "user_summary_all_periods"
            ),
            "active_users": lambda: p.write(cohorts.active_users(trades, transfers, users, tokens), "active_users"),
        }
    )
    out: dict[str, DataFrame] = {}
    for grain in ("daily", "weekly", "monthly"):
        out[f"token_concentration_{grain}"] = concentration.split_grain(shared["concentration_all_grains"], grain)
    for grain in ("daily", "weekly", "monthly", "lifetime"):
        out[f"user_summary_{grain}"] = shared["user_summary_all_periods"].filter(F.col("period_type") == grain)
    out["user_retention"] = cohorts.retention_of_users(shared["active_users"], loaded)
    out["cross_product_funnel"] = cohorts.funnel_of_users(shared["active_users"], loaded_at=loaded)
    out["data_quality_check"] = quality.data_quality_report(raw_trades, raw_p2p, as_of, exact=exact, loaded_at=loaded, repeats=raw_repeats)
    return out


def _summary(p: Project, names: list[str]) -> DataFrame:
    parts = [
        p.store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), F.lit(p.store.current_version(n)).alias("version"), F.col("rows")
        )
        for n in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def full_refresh_run(spark: SparkSession, location: str, warehouse: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Build the whole project from the first loads; returns each stored table's version and rows.

    Facts are stored with one row per id (the latest version wins). Every table replaces its earlier version,
    so nothing of earlier runs remains.
    """
    p = Project(spark, location, warehouse)
    as_of = as_of or run_time()
    _publish_staging(p, TRADES, TRANSFERS)
    trades, transfers = p.store_first_loads()
    # The quality checks see repeated rows too.
    marts = compute_marts(p, trades.facts, transfers.facts, trades.rows(), transfers.rows(), as_of, raw_repeats=trades.repeats)
    build_concurrently({name: (lambda n=name, m=mart: p.write(m, n)) for name, mart in marts.items()})
    return _summary(p, ["fact_trades", "fact_p2p", *MARTS])


def incremental_run(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    as_of: dt.datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge the next loads into the stored project; returns each stored table's version and rows.

    Without stored facts (or with ``full_refresh=True``) the first loads are built first. Marts
    are recomputed over the merged facts and merged into the stored ones; the three marts in
    ``HIGH_WATER_MARKS`` keep only rows on or after their stored latest date. With ``full_refresh`` the
    recomputed marts replace the stored ones, so that nothing of earlier runs remains.
    """
    p = Project(spark, location, warehouse)
    as_of = as_of or run_time()
    if full_refresh or not p.store.exists("fact_trades") or not p.store.exists("fact_p2p"):
        full_refresh_run(spark, location, p.store.root, as_of)
    _publish_staging(p, TRADES_NEXT, TRANSFERS_NEXT)
    facts = build_concurrently(
        {
            "fact_trades": lambda: p.merge_next_trades(TRADES_NEXT),
            "fact_p2p": lambda: p.merge_next_transfers(TRANSFERS_NEXT),
        }
    )
    trades, transfers = facts["fact_trades"], facts["fact_p2p"]

    # Merged facts have one row for each id.
    marts = compute_marts(p, trades, transfers, trades, transfers, as_of, raw_repeats=trades.limit(0))

    def step(name: str, mart: DataFrame) -> Callable[[], DataFrame]:
        if full_refresh:
            return lambda: p.write(mart, name)
        column = HIGH_WATER_MARKS.get(name)
        if column:
            mart = since_high_water_mark(mart, p.store.read_or_none(name), column)
        return lambda: p.merge(mart, name)

    build_concurrently({name: step(name, mart) for name, mart in marts.items()})
    return _summary(p, ["fact_trades", "fact_p2p", *MARTS])
