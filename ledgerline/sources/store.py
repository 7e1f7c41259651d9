"""A versioned table store on plain Parquet for keyed merges that survive interruption.

Each table is a folder of immutable versions. A write goes to a fresh version folder, and only
after Spark's job commit succeeds is an empty commit marker created for it; readers use the
newest committed version. A run stopped at any moment therefore leaves the previous version
readable and complete, and a rerun simply writes another version. Versions are never removed by
the library, which also keeps earlier states available for inspection or rollback.

Layout under the store root::

    <table>/v<sequence>-<id>/part-*.parquet
    <table>/_commits/v<sequence>-<id>

The root should be a shared file system on a cluster (the folder named by
``spark.checkpoint.dir`` by default), reachable through the Hadoop FileSystem API.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.incremental import unmatched, unmatched_by_few

_COMMITS = "_commits"
# A merge of at most this share of a table's rows leaves the others where they are.
FEW = 0.25


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the checkpoint folder already set on the
    context). Only a local-mode session without one gets a private temporary folder, so that
    tests and notebooks run; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark).rstrip('/')}/ledgerline/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _list(self, folder: str) -> list[str]:
        path = self._Path(folder)
        if not self._fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(path))

    def committed_versions(self, name: str) -> list[str]:
        return self._list(f"{self.table_folder(name)}/{_COMMITS}")

    def current_version(self, name: str) -> str | None:
        versions = self.committed_versions(name)
        return f"{self.table_folder(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def _next_version(self, name: str) -> str:
        seen = [v for v in self._list(self.table_folder(name)) if v.startswith("v")]
        seq = max((int(v[1:].split("-", 1)[0]) for v in seen), default=0) + 1
        return f"v{seq:012d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return the stored rows.

        The commit marker is created only after the data write has committed, so an interrupted
        write is never visible. Reading the previous version while writing this one is safe,
        since every version has its own folder.
        """
        version = self._next_version(name)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_folder(name)}/{version}")
        return self._commit(name, version)

    def merge(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Upsert ``df`` into ``name`` on ``keys``, NULL equal to NULL, and return the stored rows.

        The rows of ``df`` are stored first, so that they are computed once; those of the previous version that they
        don't replace follow, and then the commit marker.
        """
        target = self.read_or_none(name)
        if target is None:
            return self.write(df, name)
        version = self._next_version(name)
        folder = f"{self.table_folder(name)}/{version}"
        df.select(*target.columns).write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        source = self.spark.read.schema(target.schema).parquet(folder)
        size = source.count()
        kept = unmatched_by_few(target, source, keys, size) if size <= FEW * target.count() else unmatched(target, source, keys)
        kept.write.mode("append").option("compression", "zstd").parquet(folder)
        return self._commit(name, version)

    def _commit(self, name: str, version: str) -> DataFrame:
        folder = f"{self.table_folder(name)}/{version}"
        marker = self._Path(f"{self.table_folder(name)}/{_COMMITS}/{version}")
        self._fs.create(marker, False).close()
        return self.spark.read.parquet(folder)


def _split(path: str) -> tuple[str, str]:
    root, _, name = path.rstrip("/").rpartition("/")
    if not root or not name:
        raise ValueError(f"expected a table path like <folder>/<table>, got {path!r}")
    return root, name


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the table at ``path``, replacing any earlier version atomically.

    Used for first builds and full refreshes; returns the stored rows.
    """
    root, name = _split(path)
    return TableStore(df.sparkSession, root).write(df, name)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    root, name = _split(path)
    return TableStore(spark, root).read(name)
