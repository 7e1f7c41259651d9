"""Snapshot history: every version of a record over a series of loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_snapshot(load: DataFrame, number: int = 1) -> DataFrame:
    """The history after its first load: one open version for each row, opened by load ``number``."""
    return load.select("*", F.lit(number).cast("bigint").alias("valid_from_load"), F.lit(None).cast("bigint").alias("valid_to_load"), F.lit(True).alias("is_current"))


def apply_load(history: DataFrame, load: DataFrame, key: str, tracked: Sequence[str], number: int) -> DataFrame:
    """The history after a further load, which has one row for each ``key``.

    A new key opens a version. A known one whose ``tracked`` columns differ (NULL equals only NULL) closes its open
    version and opens another; otherwise nothing changes, so applying a load again has no effect. Keys absent from
    the load stay open. Closed versions are passed through without a shuffle.
    """
    columns = [c for c in history.columns if c not in ("valid_from_load", "valid_to_load", "is_current")]
    version = F.struct(*columns, "valid_from_load", "valid_to_load", "is_current")
    open_versions = history.where("is_current").select(F.col(key).alias("__old_key"), version.alias("__old"))
    fresh = first_snapshot(load.select(columns), number).select(F.col(key).alias("__new_key"), version.alias("__new"))
    both = open_versions.join(fresh, F.col("__old_key").eqNullSafe(F.col("__new_key")), "full")
    old, new = F.col("__old"), F.col("__new")
    same = F.lit(True)
    for column in tracked:
        same &= old[column].eqNullSafe(new[column])
    closed = old.withField("valid_to_load", F.lit(number).cast("bigint")).withField("is_current", F.lit(False))
    versions = F.when(new.isNull() | (old.isNotNull() & same), F.array(old)).when(old.isNull(), F.array(new)).otherwise(F.array(closed, new))
    current = both.select(F.explode(versions).alias("version")).select("version.*")
    return history.where("not is_current").unionByName(current)
