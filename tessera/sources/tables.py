"""Reading the stored Parquet tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, keeping only ``columns`` when given.

    Selecting early lets the Parquet scan read just those columns.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def distinct_by_key(df: DataFrame, key: list[str] | str) -> DataFrame:
    """Drop exact copies of rows that repeat a key.

    The tables promise that rows equal in their key are exact copies, so removing
    duplicate rows removes duplicate keys. ``distinct`` plans as a hash aggregation
    with a map-side pass, whereas ``dropDuplicates(key)`` keeps the other columns with
    ``first`` and falls back to a sort-based aggregation when they include strings.
    ``key`` documents which columns identify a row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()


def present(*columns: str) -> Column:
    """True when every named column is non-NULL.

    Written as plain ``IS NOT NULL`` tests so that the Parquet reader receives them as
    pushed filters; ``dropna`` compiles to a count of non-NULL values that it cannot use.
    """
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
