"""Reading raw landing tables and publishing staging results as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.schemas import RAW_SCHEMAS


def raw_path(location: str, table: str, fmt: str = "parquet") -> str:
    """Path of a raw table stored as ``<location>/<table>.<format>``."""
    return f"{location.rstrip('/')}/{table}.{fmt}"


def read_raw(
    spark: SparkSession,
    location: str | None,
    table: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Scan one raw table with its declared schema.

    ``location`` is a folder holding ``<table>.<fmt>``; with ``location=None`` the table is read
    from the session catalog instead. The declared schema avoids inference and lets the scan
    prune columns and push filters down.
    """
    if location is None:
        return spark.table(table)
    declared = schema if schema is not None else RAW_SCHEMAS.get(table)
    reader = spark.read.format(fmt)
    if declared is not None:
        reader = reader.schema(declared)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(raw_path(location, table, fmt))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging result by name without storing it; returns the DataFrame unchanged."""
    df.createOrReplaceTempView(name)
    return df
