"""Jobs on ``series_meta``: the most frequent names and units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.profile import top_categories
from tessera.sources.tables import read_table

TEXT_COLUMNS = ["name", "unit"]


def name_unit_top_values(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten most frequent exact values of name and unit; NULL counts as a value."""
    return top_categories(read_table(spark, base_dir, "series_meta", TEXT_COLUMNS), TEXT_COLUMNS, top)
