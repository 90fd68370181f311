"""Exact positions and order statistics inside groups, spread over many tasks.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside one task, so
a group holding a third of the table becomes one straggler that must hold and sort all
of it. Here every group is first cut into key-range buckets, their number taken from the
group's own row count, rows are ranked inside each bucket in parallel, and the counts of
earlier buckets are added. The result is exact whatever the bucket boundaries are,
because equal keys always land in the same bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.partitions import gather
from tessera.functions.times import seconds_between

# Rows one task may rank on its own; larger groups are split into more buckets.
ROWS_PER_BUCKET = 1_000_000

_ONE_GROUP = "_one_group"


def order_key(df: DataFrame, name: str) -> Column:
    """A double that increases with column ``name``, for numeric or time columns."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return seconds_between(epoch, col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("double")
    return col.cast("double")


def _grouped(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_ONE_GROUP, F.lit(0)), [_ONE_GROUP]


# Share of a large group's keys left outside the bucketed range at each end; those rows
# join the first or last bucket, so far outliers cannot stretch the buckets.
TAIL_SHARE = 0.001


def _with_bucket(df: DataFrame, keys: list[str], rows_per_bucket: int,
                 keep_count: str | None = None) -> DataFrame:
    """Add ``_b``: buckets of ``_k`` per group, about ``rows_per_bucket`` rows each.

    Buckets are equal-width between approximate quantiles TAIL_SHARE and
    1 - TAIL_SHARE of the group's keys, taken only for groups that need more than one
    bucket, so a handful of far outliers do not crowd every row into one bucket.
    """
    counts = (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_k").alias("_min"), F.max("_k").alias("_max"))
              .withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / rows_per_bucket))))
    large = counts.where(F.col("_nb") > 1).select(*keys)
    tails = (df.join(F.broadcast(large), keys, "left_semi").groupBy(*keys)
             .agg(F.percentile_approx("_k", [TAIL_SHARE, 1 - TAIL_SHARE], 10_000).alias("_q")))
    limits = (counts.join(tails, keys)
              .select(*keys, "_nb", F.col("_q")[0].alias("_lo"),
                      ((F.col("_q")[1] - F.col("_q")[0]) / F.col("_nb")).alias("_w")))
    bucket = F.when(
        F.col("_w") > 0,
        F.least(F.col("_nb") - 1, F.greatest(F.lit(0), F.floor((F.col("_k") - F.col("_lo")) / F.col("_w")))),
    ).otherwise(F.lit(0)).cast("long")
    # Each group here has over rows_per_bucket rows, so the limits are few; others use bucket 0.
    out = df.join(F.broadcast(limits), keys, "left").withColumn("_b", bucket).drop("_lo", "_nb", "_w")
    return out.join(counts.select(*keys, F.col("_n").alias(keep_count)), keys) if keep_count else out


def _bucket_offsets(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per bucket and the rows in earlier buckets of the same group."""
    counts = df.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b")
    return counts.withColumn("_off", F.sum("_c").over(w) - F.col("_c"))


def rank_within(df: DataFrame, keys: list[str], order_col: str, tiebreak: list[str] = (),
                out: str = "pos", rows_per_bucket: int = ROWS_PER_BUCKET,
                count_col: str | None = None, part_col: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its group by (order_col, *tiebreak).

    With ``count_col`` the group's row count is kept under that name as well. With ``part_col``
    the number of the row's bucket is kept, and the rows are partitioned by group and bucket.

    ``order_col`` must be numeric or a time and non-NULL. The input is read three times
    (group sizes, bucket sizes, ranking), so persist it first when it is costly.
    """
    d, gkeys = _grouped(df, keys)
    d = d.withColumn("_k", order_key(d, order_col))
    d = _with_bucket(d, gkeys, rows_per_bucket, keep_count=count_col)
    offsets = _bucket_offsets(d, gkeys).select(*gkeys, "_b", "_off")
    w = Window.partitionBy(*gkeys, "_b").orderBy(F.col("_k"), *[F.col(c) for c in tiebreak])
    if part_col:
        d = gather(d, [*gkeys, "_b"])
    ranked = (d.join(offsets, [*gkeys, "_b"])
              .withColumn(out, (F.row_number().over(w) - 1 + F.col("_off")).cast("long")))
    if part_col:
        ranked = ranked.withColumnRenamed("_b", part_col)
    drop = ["_k", "_b", "_off"] + ([] if keys else [_ONE_GROUP])
    return ranked.drop(*drop)


def values_at_ranks(df: DataFrame, keys: list[str], value_col: str, targets: DataFrame,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The value at given 0-based ranks of each group's sorted values.

    ``targets`` has the group keys, ``_name`` and ``_rank``. Only the buckets that hold a
    wanted rank are read a second time, and there equal values are counted together
    before sorting, so repeated values cost nothing extra. Returns keys, ``_name``, ``_value``.
    """
    d, gkeys = _grouped(df.select(*keys, F.col(value_col).alias("_v")), keys)
    if not keys:
        targets = targets.withColumn(_ONE_GROUP, F.lit(0))
    d = d.withColumn("_k", F.col("_v").cast("double"))
    d = _with_bucket(d, gkeys, rows_per_bucket)
    offsets = _bucket_offsets(d, gkeys)
    wanted = (targets.join(offsets, gkeys)
              .where((F.col("_rank") >= F.col("_off")) & (F.col("_rank") < F.col("_off") + F.col("_c")))
              .select(*gkeys, "_name", "_b", (F.col("_rank") - F.col("_off")).alias("_r")))
    needed = wanted.select(*gkeys, "_b").distinct()
    counts = (d.join(needed, [*gkeys, "_b"], "left_semi")
              .groupBy(*gkeys, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc")))
    w = Window.partitionBy(*gkeys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_hi", F.sum("_vc").over(w))
    found = (wanted.join(counts, [*gkeys, "_b"])
             .where((F.col("_r") >= F.col("_hi") - F.col("_vc")) & (F.col("_r") < F.col("_hi")))
             .select(*gkeys, "_name", F.col("_v").alias("_value")))
    return found.drop(_ONE_GROUP) if not keys else found
