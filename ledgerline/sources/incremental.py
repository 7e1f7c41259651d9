"""Keyed upserts, latest-version selection and high-water-mark filters on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bitmap of Spark has so many bits. There are at most so many of them (32 MB), with 16 bits for each key as far as they go.
BITMAP_BITS = 32_768
MOST_BITMAPS = 8_192
BITS_FOR_KEY = 16


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order_by: Sequence[str],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, then by the remaining columns in order.

    NULL sorts lowest everywhere and text compares by code point, so the winner is fully
    determined and a recomputation after a lost executor picks the same row. Columns in
    ``exclude`` (such as a load time) take no part in the choice. Spark plans the
    ``row_number() = 1`` filter as a per-partition group limit before the shuffle.
    """
    return number_per_key(df, keys, order_by, exclude, "__rank").filter(F.col("__rank") == 1).drop("__rank")


def number_per_key(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str], exclude: Sequence[str] = (), name: str = "place") -> DataFrame:
    """Number each key's rows from 1 in the column ``name``; the first is the one that :func:`latest_per_key` keeps."""
    key_cols = _cols(keys)
    used = set(key_cols) | set(order_by) | set(exclude)
    ranking: list[Column] = [F.col(c).desc_nulls_last() for c in order_by]
    ranking += [F.col(c).desc_nulls_last() for c in df.columns if c not in used]
    w = Window.partitionBy(*key_cols).orderBy(*ranking)
    return df.withColumn(name, F.row_number().over(w))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | str,
    latest_by: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target``: source rows replace target rows with the same key.

    Target rows whose key is absent from the source are kept, and nothing is deleted. Keys
    match NULL-safely, so a NULL key is replaced rather than inserted again, and running the
    same merge twice gives the same rows. With ``latest_by`` the source is first reduced to one
    row per key by :func:`latest_per_key`. The anti-join is an equi-join on the keys, so the
    planner can broadcast a small source (adaptive execution checks its real size) and falls back
    to a sort-merge join otherwise.
    """
    key_cols = _cols(keys)
    if latest_by is not None:
        source = latest_per_key(source, key_cols, latest_by, exclude)
    source = source.select(*target.columns)
    return unmatched(target, source, key_cols).unionByName(source)


def unmatched(target: DataFrame, source: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """The target rows whose key is absent from the source, NULL equal to NULL."""
    key_cols = _cols(keys)
    source_keys = source.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(key_cols)])
    t = target.alias("__target")
    cond = [F.col(f"__target.{k}").eqNullSafe(source_keys[f"__key_{i}"]) for i, k in enumerate(key_cols)]
    return t.join(source_keys, on=cond, how="left_anti").select(*[F.col(f"__target.{c}").alias(c) for c in target.columns])


def unmatched_by_few(target: DataFrame, source: DataFrame, keys: Sequence[str] | str, size: int) -> DataFrame:
    """The rows of :func:`unmatched` for a ``source`` of ``size`` rows, far fewer than ``target`` has.

    Bitmaps of the source's hashed keys go to every task. Target rows whose bit isn't set have no match and stay where
    they are; only the others are joined.
    """
    bitmaps = min(MOST_BITMAPS, max(1, ceil(size * BITS_FOR_KEY / BITMAP_BITS)))
    place = F.pmod(F.xxhash64(*_cols(keys)), F.lit(bitmaps * BITMAP_BITS))
    bitmap, bit = F.floor(place / BITMAP_BITS).alias("__bitmap"), place % BITMAP_BITS
    found = source.groupBy(bitmap).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    tested = target.withColumn("__bitmap", bitmap).join(F.broadcast(found), "__bitmap", "left")
    tested = tested.withColumn("__maybe", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    apart, maybe = (tested.where(F.col("__maybe") == is_set).select(*target.columns) for is_set in (False, True))
    return apart.unionByName(unmatched(maybe, source, keys))


def since_high_water_mark(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Keep source rows dated on or after the target's latest ``column`` value.

    The mark is 1970-01-01 when the target is missing or empty; rows with a NULL date are never
    kept. The mark is a one-row scalar subquery, evaluated once and folded into the filter.
    """
    if target is None:
        mark: Column = F.lit("1970-01-01").cast("date")
    else:
        mark = target.agg(F.coalesce(F.max(column), F.lit("1970-01-01").cast("date"))).scalar()
    return source.filter(F.col(column) >= mark)
