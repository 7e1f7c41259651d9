"""Continuous loads with Structured Streaming.

Raw landing folders are read as file streams with the declared schemas. Progress is recorded in
a checkpoint folder per stream, so a restarted stream resumes where it stopped:

- Appends use Spark's Parquet file sink, whose commit log makes each micro-batch land exactly once.
- Running aggregates keep their totals in Spark's state store (no watermark, so late rows are
  never dropped) and write absolute values per key with ``foreachBatch``; replaying a batch after
  a failure rewrites the same values.
- Upserts with ``foreachBatch`` choose each key's winner by a total order, so applying a batch
  twice, or batches in another order, gives the same table.

Each stored table is a :class:`~ledgerline.sources.store.TableStore` table, replaced version by
version, so readers never see a half-written batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.facts import (
    FACT_P2P_COLUMNS,
    FACT_TRADES_COLUMNS,
    batch_time,
    fact_p2p,
    fact_trades,
)
from ledgerline.operators.quality import failed_trades
from ledgerline.operators.staging import stage_p2p, stage_trades
from ledgerline.operators.summaries import SUMMARY_COLUMNS
from ledgerline.sources.incremental import latest_per_key, upsert
from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.sources.store import TableStore, new_run_folder


class StreamRun:
    """Checkpoints and stored tables of the streams of one deployment, under ``root``."""

    def __init__(self, spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.root = (root or new_run_folder(spark, "streams")).rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables")
        self.max_files_per_trigger = max_files_per_trigger

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def read(self, table: str) -> DataFrame:
        """A file stream of raw ``table``: ``<location>/<table>.parquet`` as a folder or a single file."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        path = f"{self.location}/{table}.parquet"
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.getFileStatus(hpath).isFile():
            return reader.option("pathGlobFilter", f"{table}.parquet").parquet(self.location)
        return reader.parquet(path)

    def run(self, writer) -> None:
        """Process everything available now, then stop (use another trigger to run continuously)."""
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def _trade_facts(run: StreamRun, table: str = "raw_trades") -> DataFrame:
    stream = run.read(table)
    return fact_trades(stage_trades(stream), loaded_at=batch_time(stream))


def _transfer_facts(run: StreamRun, table: str = "raw_p2p_transfers") -> DataFrame:
    stream = run.read(table)
    return fact_p2p(stage_p2p(stream), loaded_at=batch_time(stream))


def _append(run: StreamRun, facts: DataFrame, name: str) -> DataFrame:
    run.run(
        facts.writeStream.format("parquet")
        .option("path", run.output(name))
        .option("checkpointLocation", run.checkpoint(name))
        .outputMode("append")
    )
    return run.spark.read.parquet(run.output(name))


def stream_fact_trades(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append cleaned raw trades to the trade fact as files arrive; exactly once per row."""
    run = StreamRun(spark, location, root, max_files_per_trigger)
    return _append(run, _trade_facts(run), "fact_trades").select(*FACT_TRADES_COLUMNS)


def stream_fact_p2p(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append typed raw transfers to the transfer fact as files arrive; exactly once per row."""
    run = StreamRun(spark, location, root, max_files_per_trigger)
    return _append(run, _transfer_facts(run), "fact_p2p").select(*FACT_P2P_COLUMNS)


def _upsert_batches(run: StreamRun, name: str, keys: list[str], columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch's absolute values into table ``name``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        target = run.store.read_or_none(name)
        run.store.write(rows if target is None else upsert(target, rows, keys), name)

    return merge


def _latest_batches(run: StreamRun, name: str, key: str, order_by: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping per key the greatest row by (load, order_by, rest)."""
    ranking = ["load_seq", *order_by]

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_per_key(batch, key, ranking, exclude=["loaded_at_utc"])
        target = run.store.read_or_none(name)
        if target is None:
            run.store.write(fresh, name)
            return
        keys = fresh.select(key)
        contenders = target.join(keys, on=key, how="left_semi").unionByName(fresh)
        winners = latest_per_key(contenders, key, ranking, exclude=["loaded_at_utc"])
        run.store.write(target.join(keys, on=key, how="left_anti").unionByName(winners), name)

    return merge


def _foreach(run: StreamRun, df: DataFrame, name: str, fn, mode: str = "update") -> None:
    run.run(df.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint(name)).foreachBatch(fn))


def stream_latest_trades(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming upsert of the first and then the next trade load: one current row per trade id.

    A row of a later load beats any row of an earlier one; within a load the latest update wins.
    The load order is carried in the rows, so the result does not depend on batch order.
    """
    run = StreamRun(spark, location, root, max_files_per_trigger)
    loads = _trade_facts(run, "raw_trades").withColumn("load_seq", F.lit(0)).unionByName(
        _trade_facts(run, "raw_trades_next").withColumn("load_seq", F.lit(1))
    )
    _foreach(run, loads, "latest_trades", _latest_batches(run, "latest_trades", "trade_id", ["trade_updated_ts_utc", "status"]), "append")
    return run.store.read("latest_trades").select(*FACT_TRADES_COLUMNS)


def stream_latest_transfers(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming upsert of the first and then the next transfer load: one row per transfer id."""
    run = StreamRun(spark, location, root, max_files_per_trigger)
    loads = _transfer_facts(run, "raw_p2p_transfers").withColumn("load_seq", F.lit(0)).unionByName(
        _transfer_facts(run, "raw_p2p_transfers_next").withColumn("load_seq", F.lit(1))
    )
    _foreach(
        run, loads, "latest_transfers", _latest_batches(run, "latest_transfers", "transfer_id", ["updated_at_utc", "status"]), "append"
    )
    return run.store.read("latest_transfers").select(*FACT_P2P_COLUMNS)


def stream_token_concentration_daily(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily token volume and share kept current as trades arrive, late trades included.

    The state store keeps the running volume per (date, token); each batch writes the changed
    totals and recomputes the shares of the dates it touched.
    """
    run = StreamRun(spark, location, root, max_files_per_trigger)
    trades = _trade_facts(run)
    volumes = (
        trades.filter(F.col("trade_value_usd").isNotNull() & F.col("event_ts_utc").isNotNull())
        .groupBy(F.to_date("event_ts_utc").alias("date"), "token_id")
        .agg(F.sum("trade_value_usd").alias("total_volume_usd"))
    )
    name = "token_concentration_daily"

    def merge(changed: DataFrame, batch_id: int) -> None:
        target = run.store.read_or_none(name)
        totals = changed.select("date", "token_id", "total_volume_usd")
        if target is not None:
            totals = upsert(target.select("date", "token_id", "total_volume_usd"), totals, ["date", "token_id"])
        touched = changed.select("date").distinct()
        recomputed = totals.join(touched, on="date", how="left_semi")
        market = F.sum("total_volume_usd").over(Window.partitionBy("date"))
        shares = recomputed.select(
            "date",
            "token_id",
            "total_volume_usd",
            F.when(market != 0, F.col("total_volume_usd") / market).alias("market_share"),
            batch_time(changed).alias("loaded_at_utc"),
        )
        run.store.write(shares if target is None else upsert(target, shares, ["date", "token_id"]), name)

    _foreach(run, volumes, name, merge)
    return run.store.read(name)


def stream_user_summary_daily(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user daily summary kept current as trades arrive.

    The state store keeps one running partial per (user, day, trade id); each batch writes the
    changed partials and recomputes the summaries of the (user, day) pairs it touched, so a trade
    id repeated across batches still counts once.
    """
    run = StreamRun(spark, location, root, max_files_per_trigger)
    partials = (
        _trade_facts(run)
        .filter(F.col("event_ts_utc").isNotNull())
        .groupBy("user_id", F.to_date("event_ts_utc").cast("string").alias("period_id"), "trade_id")
        .agg(
            F.sum("trade_value_usd").alias("value_sum"),
            F.count("trade_value_usd").alias("value_count"),
            F.count_if(F.col("status") == "SUCCESS").alias("success_count"),
        )
    )
    part_keys = ["user_id", "period_id", "trade_id"]
    keys = ["user_id", "period_type", "period_id"]

    def merge(changed: DataFrame, batch_id: int) -> None:
        stored = run.store.read_or_none("user_trade_partials")
        merged = changed if stored is None else upsert(stored, changed, part_keys)
        merged = run.store.write(merged, "user_trade_partials")
        touched = changed.select("user_id", "period_id").distinct()
        recomputed = (
            merged.join(
                touched.select(F.col("user_id").alias("__u"), F.col("period_id").alias("__p")),
                on=[merged["user_id"].eqNullSafe(F.col("__u")), merged["period_id"] == F.col("__p")],
                how="left_semi",
            )
            .groupBy("user_id", "period_id")
            .agg(
                F.count(F.lit(1)).alias("total_trades"),
                F.sum("value_sum").alias("total_value_usd"),
                F.sum("value_count").alias("n_values"),
                F.sum("success_count").alias("successful_trades"),
            )
            .select(
                "user_id",
                F.lit("daily").alias("period_type"),
                "period_id",
                "total_trades",
                "total_value_usd",
                F.when(F.col("n_values") > 0, F.col("total_value_usd") / F.col("n_values")).alias("avg_trade_value_usd"),
                F.col("successful_trades").cast("long").alias("successful_trades"),
            )
        )
        target = run.store.read_or_none("user_summary_daily")
        run.store.write(recomputed if target is None else upsert(target, recomputed, keys), "user_summary_daily")

    _foreach(run, partials, "user_summary_daily", merge)
    return run.store.read("user_summary_daily").select(*SUMMARY_COLUMNS)


def stream_failed_trades_daily(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily count of trades that are not filled, kept current as trades arrive."""
    run = StreamRun(spark, location, root, max_files_per_trigger)
    counts = failed_trades(_trade_facts(run))
    name = "failed_trades_daily"
    _foreach(run, counts, name, _upsert_batches(run, name, ["snapshot_date"], ["snapshot_date", "check_name", "cnt"]))
    return run.store.read(name)


def stream_first_activity(spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's first transfer and first trade, kept current as both streams arrive.

    The state store keeps the running minimum per user, so a late, earlier event replaces a
    later first time.
    """
    run = StreamRun(spark, location, root, max_files_per_trigger)
    events = (
        _trade_facts(run).select("user_id", "event_ts_utc", F.lit("trade").alias("activity"))
        .unionByName(
            _transfer_facts(run).select(F.col("sender_id").alias("user_id"), "event_ts_utc", F.lit("p2p").alias("activity"))
        )
    )
    firsts = events.groupBy("user_id").agg(
        F.min(F.when(F.col("activity") == "p2p", F.col("event_ts_utc"))).alias("first_p2p_ts"),
        F.min(F.when(F.col("activity") == "trade", F.col("event_ts_utc"))).alias("first_trade_ts"),
    )
    name = "first_activity"
    _foreach(run, firsts, name, _upsert_batches(run, name, ["user_id"], ["user_id", "first_p2p_ts", "first_trade_ts"]))
    return run.store.read(name)


__all__ = [
    "StreamRun",
    "stream_fact_trades",
    "stream_fact_p2p",
    "stream_latest_trades",
    "stream_latest_transfers",
    "stream_token_concentration_daily",
    "stream_user_summary_daily",
    "stream_failed_trades_daily",
    "stream_first_activity",
]
