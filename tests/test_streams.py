"""Streaming loads equal their batch jobs, whatever the batch boundaries, across restarts."""

import pytest

from ledgerline.plans import jobs
from ledgerline.streaming import loads
from tests.compare import LOAD_TIME_COLUMNS, assert_same_rows, spark_rows
from tests.conftest import RAW_TABLES

PARTS = 3


def _same(a, b):
    cols = sorted(c for c in a.columns if c not in LOAD_TIME_COLUMNS)
    assert sorted(c for c in b.columns if c not in LOAD_TIME_COLUMNS) == cols
    assert_same_rows(spark_rows(a.select(*cols))[1], spark_rows(b.select(*cols))[1])


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The smallest tables, each split into several files so a stream sees several batches."""
    root = tmp_path_factory.mktemp("landing")
    for t in RAW_TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").repartition(PARTS).write.parquet(f"{root}/{t}.parquet")
    return str(root)


CASES = {
    "stream_fact_trades": jobs.build_fact_trades,
    "stream_fact_p2p": jobs.build_fact_p2p,
    "stream_latest_trades": jobs.merge_fact_trades_next,
    "stream_latest_transfers": jobs.merge_fact_p2p_next,
    "stream_token_concentration_daily": jobs.token_concentration_daily,
    "stream_user_summary_daily": jobs.user_summary_daily,
    "stream_failed_trades_daily": jobs.dq_failed_trades,
    "stream_first_activity": jobs.first_activity,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_in_many_batches_equals_batch_job(spark, landing, tmp_path, name):
    streamed = getattr(loads, name)(spark, landing, root=str(tmp_path / "run"), max_files_per_trigger=1)
    _same(streamed, CASES[name](spark, landing))


@pytest.mark.parametrize("name", ["stream_fact_trades", "stream_token_concentration_daily", "stream_user_summary_daily", "stream_first_activity"])
def test_restarted_stream_resumes_without_loss_or_doubles(spark, sf0001, tmp_path, name):
    raw = spark.read.parquet(f"{sf0001}/raw_trades.parquet")
    first, rest = raw.randomSplit([0.6, 0.4], seed=11)
    folder = tmp_path / "landing"
    for t in RAW_TABLES:
        if t != "raw_trades":
            spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    first.write.parquet(f"{folder}/raw_trades.parquet")
    run = str(tmp_path / "run")
    getattr(loads, name)(spark, str(folder), root=run).count()
    rest.write.mode("append").parquet(f"{folder}/raw_trades.parquet")
    resumed = getattr(loads, name)(spark, str(folder), root=run)
    _same(resumed, CASES[name](spark, str(folder)))
