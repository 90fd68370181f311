"""Differences of times that no session time zone can shift."""

from __future__ import annotations

from pyspark.sql import Column


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, both of the same timestamp type, to the microsecond.

    Subtracting keeps zone-free timestamps zone-free; ``timestamp_diff`` reads them in the
    session's zone, where an hour can be missing or occur twice.
    """
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double")
