"""How two versions of a keyed table differ."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numbers this close, as a share of the larger one, are equal.
TOLERANCE = 1e-6
# Tables are compared by the checksums of so many groups of keys first.
GROUPS = 1 << 14


def _differs(stored: Column, rebuilt: Column, kind: T.DataType) -> Column:
    same = stored.eqNullSafe(rebuilt)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        close = F.abs(stored - rebuilt) <= F.greatest(F.abs(stored), F.abs(rebuilt)) * TOLERANCE
        same |= F.coalesce(close, F.lit(False))
    return ~same


def _checksums(table: DataFrame, keys: Sequence[str], values: Sequence[str], sign: int) -> DataFrame:
    """Each row's group, and what it adds to the group's checksums: its hash in two halves, whose sums don't overflow."""
    columns = [F.col(c) for c in (*keys, *values)]
    # A hash passes over NULL.
    hashed = F.xxhash64(*columns, *[c.isNull() for c in columns])
    halves = [hashed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(hashed, 32)]
    return table.select(
        _group(keys).alias("group"),
        F.lit(int(sign > 0)).alias("stored"),
        F.lit(int(sign < 0)).alias("rebuilt"),
        *[(half * sign).alias(f"half{i}") for i, half in enumerate(halves)],
    )


def _group(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(GROUPS))


def table_drift(stored: DataFrame, rebuilt: DataFrame, keys: Sequence[str], ignored: Collection[str] = ()) -> DataFrame:
    """One row that counts how ``stored`` differs from ``rebuilt``.

    Rows pair on ``keys``, NULL equal to NULL, which must be unique on both sides. ``missing_rows`` are keys of the
    rebuilt table alone, ``surplus_rows`` of the stored one alone, and ``changed_rows`` those whose other columns
    differ, apart from ``ignored`` ones and from rounding.

    Groups of keys whose rows have the same number and checksums of 64 bits on both sides are equal; only the rows of the
    others are brought together.
    """
    values = [f for f in rebuilt.schema if f.name not in keys and f.name not in ignored]
    names = [f.name for f in values]
    sums = _checksums(stored, keys, names, 1).unionByName(_checksums(rebuilt, keys, names, -1)).groupBy("group")
    groups = sums.agg(*[F.sum(c).alias(c) for c in ("stored", "rebuilt", "half0", "half1")])
    equal = (F.col("stored") == F.col("rebuilt")) & (F.col("half0") == 0) & (F.col("half1") == 0)
    apart = F.broadcast(groups.where(~equal).select(F.col("group").alias("__group")))
    stored, rebuilt = (table.join(apart, _group(keys) == apart["__group"], "left_semi") for table in (stored, rebuilt))
    key = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    side = lambda df, name: df.select(key.alias(f"{name}_key"), F.struct(F.lit(True).alias("found"), *[f.name for f in values]).alias(name))
    matches = [F.col(f"stored_key.k{i}").eqNullSafe(F.col(f"rebuilt_key.k{i}")) for i in range(len(keys))]
    pairs = side(stored, "stored").join(side(rebuilt, "rebuilt"), matches, "full")
    old, new = F.col("stored"), F.col("rebuilt")
    changed = F.lit(False)
    for field in values:
        changed |= _differs(old[field.name], new[field.name], field.dataType)
    compared = pairs.agg(
        F.count(old).alias("stored_rows"),
        F.count(new).alias("rebuilt_rows"),
        F.count_if(old.isNull()).alias("missing_rows"),
        F.count_if(new.isNull()).alias("surplus_rows"),
        F.count_if(old.isNotNull() & new.isNotNull() & changed).alias("changed_rows"),
    )
    none = [F.lit(0).cast("long").alias(c) for c in compared.columns[2:]]
    same = groups.where(equal).select(F.col("stored").alias("stored_rows"), F.col("rebuilt").alias("rebuilt_rows"), *none)
    return compared.unionByName(same).agg(*[F.sum(c).alias(c) for c in compared.columns])
