"""A stored table divided by month, whose merges rewrite only the months they touch.

Every write of a month goes to a fresh folder. A commit is one small JSON file that lists the folder of each month
and the table's columns; readers follow the newest commit. A merge commits once, after all its folders are complete,
so a run stopped at any moment leaves the old table whole, and months that a merge doesn't touch keep their files.

Layout under the table's path::

    data/<run>/<month>/part-*.parquet
    commits/<number>.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.incremental import upsert

_FOLDER = "__folder"
_UNDATED = "undated"


class MonthlyTable:
    """The table at ``path``, divided by the text column ``month``; rows with a NULL month have a part of their own."""

    def __init__(self, spark: SparkSession, path: str, month: str = "month_id"):
        self.spark, self.path, self.month = spark, path.rstrip("/"), month
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _names(self, folder: str) -> list[str]:
        path = self._Path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def _commits(self) -> list[str]:
        return [n for n in self._names(f"{self.path}/commits") if n.endswith(".json")]

    def _current(self) -> dict | None:
        commits = self._commits()
        if not commits:
            return None
        return json.loads(self.spark.read.text(f"{self.path}/commits/{commits[-1]}", wholetext=True).first()[0])

    def folders(self) -> dict[str | None, str]:
        """The folder of each stored month."""
        return {month: folder for month, folder in (self._current() or {"months": []})["months"]}

    def read(self, months: Iterable[str | None] | None = None) -> DataFrame:
        """The stored rows, of the given months only or of all."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no committed table at {self.path}")
        schema = T.StructType.fromJson(current["columns"])
        wanted = None if months is None else set(months)
        folders = [f"{self.path}/data/{folder}" for month, folder in current["months"] if wanted is None or month in wanted]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame) -> dict[str | None, str]:
        """Store rows by month; returns each month's folder. Adaptive execution splits large months over tasks."""
        run = uuid.uuid4().hex
        named = df.withColumn(_FOLDER, F.coalesce(self.month, F.lit(_UNDATED))).hint("rebalance", _FOLDER)
        named.write.partitionBy(_FOLDER).parquet(f"{self.path}/data/{run}")
        found = [n for n in self._names(f"{self.path}/data/{run}") if n.startswith(f"{_FOLDER}=")]
        written = {n.partition("=")[2]: f"{run}/{n}" for n in found}
        self._made.update(written.values())
        return {None if month == _UNDATED else month: folder for month, folder in written.items()}

    def _commit(self, months: dict[str | None, str], columns: T.StructType) -> None:
        """Make the given folders the table. Fails if another writer committed meanwhile."""
        listed = sorted(months.items(), key=lambda m: m[0] or "")
        body = json.dumps({"months": listed, "columns": columns.jsonValue()}, indent=1)
        number = int(self._commits()[-1].partition(".")[0]) + 1 if self._commits() else 1
        draft, final = (self._Path(f"{self.path}/commits/{name}") for name in (f".{uuid.uuid4().hex}", f"{number:012d}.json"))
        stream = self._fs.create(draft, False)
        stream.write(bytearray(body.encode()))
        stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"another writer has changed the table at {self.path}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole table; returns the stored rows."""
        self._commit(self._write(df), df.schema)
        return self.read()

    def merge(self, source: DataFrame, key: str) -> DataFrame:
        """Upsert ``source``, which has one row for each ``key``, and report what changed in each month.

        A row whose month changes moves there. One report row for each month stored before or after: its rows before
        and after, keys ``inserted``, ``replaced`` within the month, ``moved_in`` and ``moved_out``, and whether it
        was ``rewritten``. Only rewritten months get new folders, and only they and all rows' keys are read.
        """
        month = self.month
        before, stored = self.folders(), self.read()
        rows_before = {r[month]: r["count"] for r in stored.groupBy(month).count().collect()}
        old = stored.select(F.col(key).alias("__key"), F.col(month).alias("__old"), F.lit(True).alias("__stored"))
        pairs = source.join(old, F.col(key).eqNullSafe(F.col("__key")), "left").groupBy(month, "__old", "__stored").count().collect()
        # At most one entry for every pair of months.
        changes: dict[str | None, dict[str, int]] = {}

        def add(at: str | None, what: str, n: int) -> None:
            changes.setdefault(at, {}).setdefault(what, 0)
            changes[at][what] += n

        for pair in pairs:
            new, earlier, n = pair[month], pair["__old"], pair["count"]
            if not pair["__stored"]:
                add(new, "inserted", n)
            elif new == earlier:
                add(new, "replaced", n)
            else:
                add(new, "moved_in", n)
                add(earlier, "moved_out", n)
        if changes:
            rewritten = self._write(upsert(self.read(changes), source, key))
            untouched = {m: folder for m, folder in before.items() if m not in changes}
            self._commit(untouched | rewritten, stored.schema)
        rows_after = {r[month]: r["count"] for r in self.read().groupBy(month).count().collect()}
        kinds = ("inserted", "replaced", "moved_in", "moved_out")
        report = [
            (m, rows_before.get(m, 0), rows_after.get(m, 0), *(changes.get(m, {}).get(k, 0) for k in kinds), m in changes)
            for m in sorted(rows_before.keys() | rows_after.keys(), key=lambda m: m or "")
        ]
        counts = ", ".join(f"{c} bigint" for c in ("rows_before", "rows_after", *kinds))
        return self.spark.createDataFrame(report, f"{month} string, {counts}, rewritten boolean")

    def remove_unused(self) -> list[str]:
        """Delete the folders that this object wrote and no month uses any more; returns them.

        Folders of earlier runs stay. Readers that still follow an older commit must be done.
        """
        unused = sorted(self._made - set(self.folders().values()))
        for folder in unused:
            self._fs.delete(self._Path(f"{self.path}/data/{folder}"), True)
        self._made -= set(unused)
        return unused
