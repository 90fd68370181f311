"""Profiles of any tables, for the columns that the caller names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.profile import profile_table
from tessera.sources.tables import read_table

ORDER_COLUMNS = {
    "lineitem": ["l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus"],
    "orders": ["o_totalprice", "o_orderstatus", "o_orderpriority"],
    "part": ["p_size", "p_retailprice", "p_brand", "p_type"],
}


def table_profiles(spark: SparkSession, base_dir: str, columns: dict[str, list[str]] = ORDER_COLUMNS) -> DataFrame:
    """The profile of the named columns of each table; see ``profile_table`` for the rows.

    Columns of number types are numeric, all others are profiled by their most frequent values.
    Repeated rows count each time.
    """
    parts = []
    for table, names in columns.items():
        df = read_table(spark, base_dir, table, names).persist()
        numeric = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
        profile = profile_table(df, numeric, [c for c in names if c not in numeric])
        parts.append(profile.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, parts)
