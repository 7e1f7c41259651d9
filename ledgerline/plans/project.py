"""A project: one folder of raw landing tables and one store for the tables built from it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.times import run_time
from ledgerline.operators.facts import TRADE_VERSION, TRANSFER_VERSION, fact_p2p, fact_trades, latest_trades, latest_transfers
from ledgerline.operators.staging import stage_p2p, stage_tokens, stage_trades, stage_users
from ledgerline.sources.incremental import number_per_key
from ledgerline.sources.raw import read_raw
from ledgerline.sources.store import TableStore, new_run_folder

TRADES = "raw_trades"
TRADES_NEXT = "raw_trades_next"
TRANSFERS = "raw_p2p_transfers"
TRANSFERS_NEXT = "raw_p2p_transfers_next"

# Merge keys of every stored table.
KEYS: dict[str, list[str]] = {
    "fact_trades": ["trade_id"],
    "fact_p2p": ["transfer_id"],
    "token_concentration_daily": ["date", "token_id"],
    "token_concentration_weekly": ["week_id", "token_id"],
    "token_concentration_monthly": ["month_id", "token_id"],
    "user_summary_daily": ["user_id", "period_type", "period_id"],
    "user_summary_weekly": ["user_id", "period_type", "period_id"],
    "user_summary_monthly": ["user_id", "period_type", "period_id"],
    "user_summary_lifetime": ["user_id", "period_type", "period_id"],
    "user_retention": ["cohort_date", "cohort_type", "region", "token_category", "period_offset"],
    "cross_product_funnel": ["cohort_date", "cohort_type", "region"],
    "data_quality_check": ["snapshot_date", "check_name"],
}


# Independent tables built at the same time, as concurrent Spark jobs sharing the cluster.
CONCURRENT_MODELS = 4
Stored = TypeVar("Stored")


def build_concurrently(
    steps: dict[str, Callable[[], Stored]], workers: int = CONCURRENT_MODELS
) -> dict[str, Stored]:
    """Run independent build steps as concurrent Spark jobs; returns what each step stored."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass(frozen=True)
class Load:
    """A stored load: ``facts`` has one row for each id, ``repeats`` all rows of the ids that came more than once."""

    facts: DataFrame
    repeats: DataFrame

    def rows(self) -> DataFrame:
        """Every row of the load that has an id."""
        return self.facts.unionByName(self.repeats.where("place > 1").select(self.facts.columns))


class Project:
    """Raw inputs at ``location`` and a :class:`TableStore` at ``warehouse``.

    Without a warehouse, each project gets a fresh folder under the session's shared folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        warehouse: str | None = None,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.store = TableStore(spark, warehouse or new_run_folder(spark, "project"))

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.location, table, self.fmt)

    def staged_trades(self, table: str = TRADES) -> DataFrame:
        return stage_trades(self.raw(table))

    def staged_p2p(self, table: str = TRANSFERS) -> DataFrame:
        return stage_p2p(self.raw(table))

    def users(self) -> DataFrame:
        return stage_users(self.raw("raw_users"))

    def tokens(self) -> DataFrame:
        return stage_tokens(self.raw("raw_tokens"))

    def trades(self, table: str = TRADES, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Fact trades of one load, repeats kept."""
        return fact_trades(self.staged_trades(table), loaded_at)

    def p2p(self, table: str = TRANSFERS, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Fact transfers of one load, repeats kept."""
        return fact_p2p(self.staged_p2p(table), loaded_at)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df``; returns the stored rows."""
        return self.store.write(df, name)

    def merge(self, df: DataFrame, name: str, keys: list[str] | None = None) -> DataFrame:
        """Upsert ``df`` into table ``name`` on its keys (NULL-safe); returns the stored rows."""
        return self.store.merge(df, name, keys or KEYS[name])

    def store_first_loads(self) -> tuple[Load, Load]:
        """Store the first loads of trades and transfers as the keyed facts, latest version per id."""
        loaded = run_time()
        loads = build_concurrently(
            {
                "fact_trades": lambda: self._store_load(self.staged_trades(), lambda rows: fact_trades(rows, loaded), TRADE_VERSION, "fact_trades"),
                "fact_p2p": lambda: self._store_load(self.staged_p2p(), lambda rows: fact_p2p(rows, loaded), TRANSFER_VERSION, "fact_p2p"),
            }
        )
        return loads["fact_trades"], loads["fact_p2p"]

    def _store_load(self, staged: DataFrame, typed: Callable[[DataFrame], DataFrame], version: list[str], name: str) -> Load:
        """Only hashes of ids are shuffled to find the repeated ones; rows whose id comes once are stored as they are read."""
        key = KEYS[name][0]
        hashes = staged.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("id_hash")).agg(F.count("*").alias("rows"))
        repeated = self.write(hashes.where("rows > 1").select("id_hash"), f"{name}_repeated_ids")
        same = F.xxhash64(staged[key]) == repeated["id_hash"]
        copies = typed(staged.join(repeated, same, "left_semi"))
        repeats = self.write(number_per_key(copies, key, version, exclude=["loaded_at_utc"]), f"{name}_repeats")
        once = typed(staged.join(repeated, same, "left_anti"))
        return Load(self.write(once.unionByName(repeats.where("place = 1").drop("place")), name), repeats)

    def store_first_trades(self) -> DataFrame:
        """Store the first trade load as the keyed fact table, latest version per id."""
        return self.write(latest_trades(self.trades(TRADES, run_time())), "fact_trades")

    def store_first_transfers(self) -> DataFrame:
        return self.write(latest_transfers(self.p2p(TRANSFERS, run_time())), "fact_p2p")

    def merge_next_trades(self, table: str = TRADES_NEXT) -> DataFrame:
        """Upsert the latest version of each id in the next trade load into the stored fact."""
        return self.merge(latest_trades(self.trades(table, run_time())), "fact_trades")

    def merge_next_transfers(self, table: str = TRANSFERS_NEXT) -> DataFrame:
        return self.merge(latest_transfers(self.p2p(table, run_time())), "fact_p2p")
