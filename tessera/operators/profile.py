"""Column profiling: summaries, pairwise matrices, frequent values, bins and samples.

Pairwise statistics are computed for one triangle in a single aggregation and mirrored.
Frequent-value and bin tables are built from partial aggregates, so no group or column
is ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keyed_random import uniform
from tessera.functions.moments import describe_values
from tessera.functions.numeric import is_finite
from tessera.sources.tables import present


def to_long(df: DataFrame, columns: list[str], ids: list[str] = (), name: str = "column",
            value: str = "value", cast: str | None = "double") -> DataFrame:
    """Unpivot ``columns`` into (ids..., name, value) rows."""
    cols = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in columns]
    wide = df.select(*ids, *cols)
    return wide.unpivot(list(ids), list(columns), name, value)


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Statistics of each column over its non-NULL, non-NaN values.

    Columns without any value give no row.
    """
    long = to_long(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return describe_values(long, ["column"])


def _pair_rows(pairs: dict[tuple[str, str], dict[str, object]], columns: list[str]) -> list:
    """Mirror upper-triangle results into every ordered pair, in column order."""
    rows = []
    for a in columns:
        for b in columns:
            key = (a, b) if columns.index(a) <= columns.index(b) else (b, a)
            rows.append((a, b, pairs[key]))
    return rows


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, over the rows where both values are present.

    r is 0 with fewer than 2 such rows or zero variance on either side, the diagonal
    included; a defined diagonal is exactly 1. ``corr`` would raise on a constant column
    under ANSI mode, so r is built from ``regr_sxy``, ``regr_sxx`` and ``regr_syy``.
    Output: col_a, col_b, n_pairs, r.
    """
    clean = df.select(*[F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                        for c in columns])
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    aggs = []
    for i, j in pairs:
        a, b = F.col(columns[i]), F.col(columns[j])
        aggs += [F.count_if(a.isNotNull() & b.isNotNull()).alias(f"n_{i}_{j}"),
                 F.regr_sxy(b, a).alias(f"sxy_{i}_{j}"), F.regr_sxx(b, a).alias(f"sxx_{i}_{j}"),
                 F.regr_syy(b, a).alias(f"syy_{i}_{j}")]
    sums = clean.agg(*aggs)
    parts = []
    for i in range(len(columns)):
        for j in range(len(columns)):
            lo, hi = min(i, j), max(i, j)
            n = F.col(f"n_{lo}_{hi}")
            sxx, syy, sxy = F.col(f"sxx_{lo}_{hi}"), F.col(f"syy_{lo}_{hi}"), F.col(f"sxy_{lo}_{hi}")
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            r = (F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(
                F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
            parts.append(F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"),
                                  n.cast("long").alias("n_pairs"),
                                  F.when(defined, r).otherwise(F.lit(0.0)).alias("r")))
    return sums.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def covariance_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample covariance (divisor n - 1) of every ordered pair, NULL when n < 2.

    Rows with any NULL among ``columns`` are left out first.
    """
    complete = df.select(*columns).where(present(*columns))
    aggs = [F.covar_samp(columns[i], columns[j]).alias(f"c_{i}_{j}")
            for i, j in combinations_with_replacement(range(len(columns)), 2)]
    sums = complete.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    parts = []
    for i in range(len(columns)):
        for j in range(len(columns)):
            lo, hi = min(i, j), max(i, j)
            cov = F.when(F.col("_n") >= 2, F.col(f"c_{lo}_{hi}"))
            parts.append(F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"),
                                  cov.cast("double").alias("cov")))
    return sums.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def gram_matrix(df: DataFrame, terms: list[str], target: str, intercept: str = "one") -> DataFrame:
    """Sums of products of the design terms (with a leading constant) and of term x target.

    Output: row_term, col_term, value; the target appears as col_term only.
    """
    names = [intercept] + list(terms)
    cols = {intercept: F.lit(1.0), **{t: F.col(t).cast("double") for t in terms}}
    tgt = F.col(target).cast("double")
    aggs = []
    for i, j in combinations_with_replacement(range(len(names)), 2):
        aggs.append(F.sum(cols[names[i]] * cols[names[j]]).alias(f"g_{i}_{j}"))
    for i in range(len(names)):
        aggs.append(F.sum(cols[names[i]] * tgt).alias(f"t_{i}"))
    sums = df.agg(*aggs)
    parts = []
    for i in range(len(names)):
        for j in range(len(names)):
            lo, hi = min(i, j), max(i, j)
            parts.append(F.struct(F.lit(names[i]).alias("row_term"), F.lit(names[j]).alias("col_term"),
                                  F.coalesce(F.col(f"g_{lo}_{hi}"), F.lit(0.0)).alias("value")))
        parts.append(F.struct(F.lit(names[i]).alias("row_term"), F.lit(target).alias("col_term"),
                              F.coalesce(F.col(f"t_{i}"), F.lit(0.0)).alias("value")))
    return sums.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def top_values(long: DataFrame, keys: list[str], value: str = "value", top: int = 10) -> DataFrame:
    """The ``top`` most frequent values per group of ``keys``: keys, value, n, rank.

    Ties go to the smaller value (binary order, which is code point order), NULL last.
    Counting is a partial-then-final aggregation; the ``row_number() <= top`` filter
    becomes a group limit applied before the shuffle.
    """
    counts = long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col(value).asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .withColumn("rank", F.col("rank").cast("int")))


def top_categories(df: DataFrame, columns: list[str], top: int = 10) -> DataFrame:
    """Most frequent values of text columns; NULL is a value of its own.

    Output: column, value, n, rank.
    """
    long = to_long(df, columns, cast="string")
    return top_values(long, ["column"], "value", top).select("column", "value", "n", "rank")


def profile_table(df: DataFrame, numeric: list[str], text: list[str], top: int = 10,
                  n_columns: int | None = None) -> DataFrame:
    """The whole profile of some columns of a table as long rows; ``df`` should be persisted.

    Sections: ``shape`` (rows, columns, numeric_columns), ``describe`` (each statistic of each
    numeric column that has values), ``correlation`` (r of each ordered pair of numeric columns) and
    ``category`` (counts of the most frequent values of each text column, NULL being one of its
    own). Numbers that are not finite are missing. ``n_columns`` is the number to report if it is
    not that of the named columns.
    Output: section, col_a, col_b, stat, category, value.
    """
    none = F.lit(None).cast("string")
    numbers = df.select(*(F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in numeric))
    counts = {"columns": n_columns or len(numeric) + len(text), "numeric_columns": len(numeric)}
    shape = df.agg(F.count("*").cast("double").alias("rows")).withColumns(
        {name: F.lit(float(n)) for name, n in counts.items()}).unpivot([], ["rows", *counts], "stat", "value")
    parts = [shape.select(F.lit("shape").alias("section"), none.alias("col_a"), none.alias("col_b"), "stat",
                          none.alias("category"), "value")]
    if numeric:
        found = describe_columns(numbers, numeric)
        stats = [c for c in found.columns if c != "column"]
        parts.append(found.select("column", *(F.col(c).cast("double") for c in stats))
                     .unpivot(["column"], stats, "stat", "value")
                     .select(F.lit("describe"), "column", none, "stat", none, "value"))
        parts.append(correlation_matrix(numbers, numeric).select(
            F.lit("correlation"), "col_a", "col_b", F.lit("r"), none, "r"))
    if text:
        parts.append(top_values(to_long(df, text, cast="string"), ["column"], "value", top).select(
            F.lit("category"), "column", none, F.lit("count"), "value", F.col("n").cast("double")))
    return reduce(DataFrame.unionAll, parts)


def column_means(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Row count and mean of each feature per label."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in features])


def label_entropy(df: DataFrame, label: str) -> DataFrame:
    """Shannon entropy in bits of the label distribution: n, n_classes, entropy.

    Counts per label first, then ``log2(n) - sum(c log2 c) / n`` over that small table.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("c"))
    agg = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("k"),
                     F.sum(F.col("c") * F.log2("c")).alias("s"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    ent = F.when(n > 0, F.log2(n) - F.col("s") / n).otherwise(F.lit(0.0))
    return agg.select(n.alias("n"), F.col("k").cast("long").alias("n_classes"),
                      F.greatest(ent, F.lit(0.0)).alias("entropy"))


def histogram(df: DataFrame, keys: list[str], value: str, bins: int = 22) -> DataFrame:
    """Equal-width bin counts per group, empty bins included: keys, bin, lower, n.

    width = (max - min) / bins, or 1 when that is 0; a value x falls in bin
    min(bins - 1, floor((x - min) / width)). Spark's ``width_bucket`` would put the
    maximum in an extra bin, so the bin is computed directly. The limits of the groups are
    kept first: Spark then knows their size and, if it is small, sends them to the values
    instead of shuffling those.
    """
    stats = (df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
             .withColumn("_w", F.when(F.col("_hi") > F.col("_lo"),
                                      (F.col("_hi") - F.col("_lo")) / bins).otherwise(F.lit(1.0)))).persist()
    stats.count()
    binned = (df.join(stats.select(*keys, "_lo", "_w"), list(keys))
              .select(*keys, F.least(F.lit(bins - 1), F.floor((F.col(value) - F.col("_lo")) / F.col("_w")))
                      .cast("int").alias("bin")))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [*keys, "bin"], "left")
            .select(*keys, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def scatter_sample(df: DataFrame, key: str, x: str, y: str, extra: list[str] = (),
                   m: int = 800, seed: int = 42) -> DataFrame:
    """At most ``m`` rows chosen by a keyed hash, with the extents of all rows.

    The hash picks rows without regard to position or label. ``orderBy(...).limit(m)``
    keeps m rows per partition before merging, so the sample costs one scan.
    Output: key, x, y, extra..., x_min, x_max, y_min, y_max.
    """
    sample = (df.withColumn("_u", uniform(seed, "scatter", F.col(key)))
              .orderBy("_u", key).limit(m).drop("_u"))
    extents = df.agg(F.min(x).alias("x_min"), F.max(x).alias("x_max"),
                     F.min(y).alias("y_min"), F.max(y).alias("y_max")).withColumn("_j", F.lit(0))
    return (sample.select(key, x, y, *extra).withColumn("_j", F.lit(0))
            .join(F.broadcast(extents), "_j").drop("_j"))
