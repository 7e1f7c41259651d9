"""Data assertions: each returns its violations, and an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ACCEPTED_TRADE_STATUSES = ("FILLED", "FAILED", "CANCELLED", "PENDING")


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen on more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their row counts; NULL passes."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _missing_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    # Distinct child keys with their row counts first (combined on the map side), so a key that
    # owns a large share of the child rows is one row in the anti-join, not a skewed partition.
    keys = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull())
    counted = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    return counted.join(keys, on=column, how="left_anti")


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` of ``parent`` (exact text).

    Missing keys are found per distinct key; the child rows are then picked with a semi-join
    against those keys; adaptive execution picks the join from their real size.
    """
    missing = _missing_keys(child, column, parent, field).select(column)
    return child.join(missing, on=column, how="left_semi")


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """The number of child rows violating :func:`relationships`, from per-key counts alone."""
    return _missing_keys(child, column, parent, field).agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("failures")
    )


def _result(model: str, test: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(test).alias("test_name"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def trade_data_tests(staged: DataFrame, facts: DataFrame, users: DataFrame) -> DataFrame:
    """The declared tests on staged and fact trades, one row per test, failing ones included.

    Failures count NULL staged ids, repeated staged ids, distinct unaccepted staged statuses,
    NULL fact ids and fact rows whose user is not registered.
    """
    return (
        _result("stg_trades", "not_null", "trade_id", _count(not_null(staged, "trade_id")))
        .unionByName(_result("stg_trades", "unique", "trade_id", _count(unique(staged, "trade_id"))))
        .unionByName(
            _result(
                "stg_trades",
                "accepted_values",
                "status",
                _count(accepted_values(staged, "status", ACCEPTED_TRADE_STATUSES)),
            )
        )
        .unionByName(_result("fact_trades", "not_null", "trade_id", _count(not_null(facts, "trade_id"))))
        .unionByName(
            _result(
                "fact_trades",
                "relationships",
                "user_id",
                relationship_failures(facts, "user_id", users, "user_id"),
            )
        )
    )
