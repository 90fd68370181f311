"""Partitions sized by their number of rows, so that a task's memory does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task should hold at a time; a table with more is dealt to more tasks.
ROWS_PER_TASK = 1_000_000


def gather(df: DataFrame, columns: list[str], in_order: bool = False) -> DataFrame:
    """Bring rows with equal ``columns`` into one partition, of about ``ROWS_PER_TASK`` rows.

    With ``in_order`` the partitions are ranges of ``columns``. The rows are counted first, which
    reads only the columns that filters need; persist ``df`` if it is costly.
    """
    deal = df.repartitionByRange if in_order else df.repartition
    tasks = -(-df.count() // ROWS_PER_TASK)
    if tasks < 2:
        return deal(*columns)  # one task can hold it, so adaptive execution may merge partitions
    # With fewer partitions than other shuffles have, a join would deal the rows again.
    return deal(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *columns)
