"""Series analysis over many series at once: positions, smoothing, trend, lags, outliers.

Every operator takes a long table of (keys..., position, value) and handles any number
of series in one job. Nothing sorts a whole series inside one task: positions come from
``rank_within``, which also divides long series into parts. A series that is one part, as most
are, is smoothed and compared with itself where it lies, without another shuffle. For longer ones
running sums and lags are computed inside fixed-size position blocks (lags see the last rows of
the previous block through a small halo). Per-series totals are partial-then-final aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.partitions import gather
from tessera.functions.ranking import rank_within
from tessera.functions.times import seconds_between

# Rows per position block for running sums and lags.
BLOCK = 1 << 17
MAX_LAG = 20
# Column that numbers the parts of a series; ``index_series`` partitions its rows by series and part.
PART = "_part"
# A moving average's half-width in the units that its windows are ordered by; wider than any half-width.
WIDTH_UNITS = 1 << 31


def latest_version(df: DataFrame, point: list[str], arrival: str, value: str,
                   versions: str | None = None, in_order: bool = False) -> DataFrame:
    """For each point keep the value that arrived last; a tie in arrival goes to the larger value.

    Rows are shuffled once by the point key, into partitions of a bounded number of rows (ranges
    of points if ``in_order``); inside each partition the largest value per
    (point, arrival) is taken first, which leaves one row per arrival, so ``max_by`` on
    the arrival time then picks the latest without ties. Both steps are hash
    aggregations over fixed-width buffers (a ``max`` of a struct would fall back to a
    sort-based aggregation). With ``versions`` the number of input rows of each point
    is kept under that name. Output: point..., value, arrival[, versions].
    """
    by_arrival = (gather(df, point, in_order).groupBy(*point, arrival)
                  .agg(F.max(value).alias(value), F.count(F.lit(1)).alias("_rows")))
    counts = [F.sum("_rows").cast("long").alias(versions)] if versions else []
    return by_arrival.groupBy(*point).agg(F.max_by(value, arrival).alias(value),
                                          F.max(arrival).alias(arrival), *counts)


def index_series(df: DataFrame, keys: list[str], order: str, value: str = "value",
                 pos: str = "i") -> DataFrame:
    """Number each series' rows 0..n-1 in ``order``: keys, pos, order, value and ``PART``."""
    return rank_within(df.select(*keys, order, value), keys, order, out=pos, part_col=PART).select(
        *keys, pos, order, value, PART)


def series_stats(indexed: DataFrame, keys: list[str], value: str = "value",
                 min_length: int = 10) -> DataFrame:
    """Length, mean and population variance per series with at least ``min_length`` values."""
    v = F.col(value)
    return (indexed.groupBy(*keys)
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("var_pop"))
            .where(F.col("n") >= min_length))


def _block(pos: str) -> Column:
    return F.floor(F.col(pos) / BLOCK).cast("long")


def with_figures(indexed: DataFrame, figures: DataFrame, keys: list[str], pos: str, names: list[str],
                 rows: str | None = None) -> DataFrame:
    """Add the columns ``names`` of a series' row in ``figures`` to each of its values, and ``PART``.

    That row is repeated for every part of the series, so the values of a long series are joined in
    many tasks. Series without a row are left out. With ``rows`` the size of the part is added.
    """
    parted = indexed if PART in indexed.columns else indexed.withColumn(PART, _block(pos))
    sizes = parted.groupBy(*keys, PART).agg(F.count(F.lit(1)).alias(rows or "_rows"))
    per_part = sizes.join(figures.select(*keys, *names), keys)
    return parted.join(per_part.select(*keys, PART, *names, *([rows] if rows else [])), [*keys, PART])


def running_sum(df: DataFrame, keys: list[str], pos: str, value: str, out: str,
                total: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over positions <= pos within each series.

    Block sums are accumulated over the (small) table of blocks and added to running
    sums inside each block, so the work is spread over blocks of ``BLOCK`` rows.
    With ``total`` the series' grand total is added as well.
    """
    d = df.withColumn("_blk", _block(pos))
    sums = d.groupBy(*keys, "_blk").agg(F.sum(value).alias("_bs"))
    w = Window.partitionBy(*keys).orderBy("_blk")
    sums = sums.withColumn("_boff", F.sum("_bs").over(w) - F.col("_bs"))
    if total:
        sums = sums.withColumn(total, F.sum("_bs").over(Window.partitionBy(*keys)))
    inner = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    cols = ["_boff"] + ([total] if total else [])
    return (d.join(sums.select(*keys, "_blk", *cols), [*keys, "_blk"])
            .withColumn(out, F.sum(value).over(inner) + F.col("_boff"))
            .drop("_blk", "_boff"))


def _smoothed(indexed: DataFrame, stats: DataFrame, keys: list[str], pos: str, value: str,
              min_half_width: int = 3, divisor: int = 20) -> tuple[DataFrame, DataFrame]:
    """The values with their ``moving_avg``: of series that are one part, and of longer ones.

    Because the half-width w grows with the series, a sliding sum would cost O(n w); instead the
    mean is a difference of running sums of mean-centred values at both ends of the window. In a
    series of one part, ``_x`` orders the values so that those w positions apart differ by exactly
    WIDTH_UNITS, so a frame of one row finds each end. Elsewhere the ends are joined by position.
    """
    width = F.greatest(F.lit(min_half_width), F.floor(F.col("n") / divisor)).cast("long")
    base = (with_figures(indexed, stats, keys, pos, ["n", "mean"], rows="_rows")
            .withColumn("w", width).withColumn("_d", F.col(value) - F.col("mean")))
    hi, lo = F.least(F.col("n") - 1, F.col(pos) + F.col("w")), F.greatest(F.lit(0), F.col(pos) - F.col("w"))
    extra = ["n", "mean", "_rows", "w", "_d"]

    part = Window.partitionBy(*keys, PART)
    by_x = part.orderBy("_x")
    short = (base.where("_rows = n").withColumn("_x", F.expr(f"`{pos}` * {WIDTH_UNITS}L div w"))
             .withColumn("_S", F.sum("_d").over(by_x.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_before", F.lag("_S", 1, 0.0).over(by_x))
             .withColumn("_S_hi", F.first("_S").over(by_x.rangeBetween(WIDTH_UNITS, WIDTH_UNITS)))
             .withColumn("_S_lo", F.first("_before").over(by_x.rangeBetween(-WIDTH_UNITS, -WIDTH_UNITS)))
             .withColumn("_T", F.last("_S").over(by_x.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))

    pref = running_sum(base.where("_rows != n"), keys, pos, "_d", "_S", total="_T").persist()
    hi_end = pref.where(F.col(pos) - F.col("w") >= 0).select(
        *keys, (F.col(pos) - F.col("w")).alias(pos), F.col("_S").alias("_S_hi"))
    lo_end = pref.where(F.col(pos) + F.col("w") + 1 <= F.col("n") - 1).select(
        *keys, (F.col(pos) + F.col("w") + 1).alias(pos), F.col("_S").alias("_S_lo"))
    long = pref.join(hi_end, [*keys, pos], "left").join(lo_end, [*keys, pos], "left")

    total = F.coalesce(F.col("_S_hi"), F.col("_T")) - F.coalesce(F.col("_S_lo"), F.lit(0.0))
    return tuple(df.withColumn("moving_avg", F.col("mean") + total / (hi - lo + 1))
                 .drop(*extra, "_x", "_S", "_before", "_S_hi", "_S_lo", "_T") for df in (short, long))


def moving_average(indexed: DataFrame, stats: DataFrame, keys: list[str], pos: str = "i",
                   value: str = "value", min_half_width: int = 3, divisor: int = 20) -> DataFrame:
    """Centred moving average with half-width w = max(min_half_width, n div divisor).

    The window shrinks at both ends. Output: keys, pos, value, moving_avg.
    """
    short, long = (df.select(*keys, pos, value, "moving_avg")
                   for df in _smoothed(indexed, stats, keys, pos, value, min_half_width, divisor))
    return short.unionByName(long)


def linear_trend(indexed: DataFrame, stats: DataFrame, keys: list[str], pos: str = "i",
                 value: str = "value") -> DataFrame:
    """Least-squares line value = intercept + slope * pos per kept series."""
    fit = (indexed.groupBy(*keys)
           .agg(F.count(value).alias("n"),
                F.regr_slope(F.col(value), F.col(pos).cast("double")).alias("slope"),
                F.regr_intercept(F.col(value), F.col(pos).cast("double")).alias("intercept"))
           .join(stats.select(*keys), list(keys)))
    return fit.select(*keys, "n", F.coalesce("slope", F.lit(0.0)).alias("slope"),
                      F.coalesce("intercept", F.lit(0.0)).alias("intercept"))


def detrend(indexed: DataFrame, trend: DataFrame, keys: list[str], pos: str = "i",
            value: str = "value") -> DataFrame:
    """Each value minus its series' fitted line: keys, pos, trend, detrended."""
    t = F.col("intercept") + F.col("slope") * F.col(pos)
    return (with_figures(indexed, trend, keys, pos, ["slope", "intercept"])
            .select(*keys, pos, t.alias("trend"), (F.col(value) - t).alias("detrended")))


def autocorrelation(indexed: DataFrame, stats: DataFrame, keys: list[str], pos: str = "i",
                    value: str = "value", max_lag: int = MAX_LAG) -> DataFrame:
    """ACF at lags 1..min(max_lag, n div 4 - 1) per kept series: keys, lag, acf.

    acf(L) = [sum_{i >= L} (x_i - m)(x_{i-L} - m) / (n - L)] / v with the series' mean m
    and population variance v; 0 when v = 0. In series of several parts each block of positions
    also receives the last ``max_lag`` rows of the block before it, so ``lag`` inside a block window sees
    every pair exactly once.
    """
    base = (with_figures(indexed, stats, keys, pos, ["n", "mean"], rows="_rows")
            .select(*keys, PART, pos, "_rows", "n", (F.col(value) - F.col("mean")).alias("_d"), F.lit(False).alias("_halo")))
    blocks = base.where("_rows != n").withColumn(PART, _block(pos))
    halo = (blocks.where(F.col(pos) % BLOCK >= BLOCK - max_lag)
            .withColumn(PART, F.col(PART) + 1).withColumn("_halo", F.lit(True)))
    w = Window.partitionBy(*keys, PART).orderBy(pos)
    lags = range(1, max_lag + 1)

    def products(df: DataFrame) -> DataFrame:
        lagged = df.select(*keys, "_halo", "_d", *[F.lag("_d", L).over(w).alias(f"_l{L}") for L in lags])
        return lagged.groupBy(*keys).agg(*[F.sum(F.when(~F.col("_halo"), F.col("_d") * F.col(f"_l{L}"))).alias(f"s{L}")
                                           for L in lags])

    sums = products(base.where("_rows = n")).unionByName(products(blocks.unionByName(halo)))
    long = sums.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(L).alias("lag"), F.coalesce(F.col(f"s{L}"), F.lit(0.0)).alias("s"))
        for L in range(1, max_lag + 1)])).alias("_p")).select(*keys, "_p.lag", "_p.s")
    out = long.join(stats.select(*keys, "n", "var_pop"), list(keys))
    max_l = F.least(F.lit(max_lag), F.floor(F.col("n") / 4) - 1)
    acf = F.when(F.col("var_pop") > 0, F.col("s") / (F.col("n") - F.col("lag")) / F.col("var_pop")).otherwise(0.0)
    return out.where(F.col("lag") <= max_l).select(*keys, F.col("lag").cast("int").alias("lag"),
                                                   acf.alias("acf"))


def zscore_anomalies(indexed: DataFrame, stats: DataFrame, keys: list[str], pos: str = "i",
                     order: str = "ts", value: str = "value", threshold: float = 2.5) -> DataFrame:
    """Rows whose population z-score exceeds ``threshold`` in absolute value.

    A zero deviation becomes 1. Output: keys, pos, order, value, z.
    """
    sd = F.sqrt(F.col("var_pop"))
    z = (F.col(value) - F.col("mean")) / F.when(sd > 0, sd).otherwise(F.lit(1.0))
    return (with_figures(indexed, stats, keys, pos, ["mean", "var_pop"])
            .select(*keys, pos, order, value, z.alias("z")).where(F.abs("z") > threshold))


def analyse(indexed: DataFrame, stats: DataFrame, keys: list[str], order: str = "ts") -> DataFrame:
    """The whole analysis of every series in ``stats`` as one row per value.

    Output: keys, i, order, value, moving_avg, trend, detrended, z, is_anomaly, plus the series'
    n, mean, slope, intercept and its autocorrelations as an array of (lag, acf) structs.
    """
    trend = linear_trend(indexed, stats, keys)
    acf = (autocorrelation(indexed, stats, keys).groupBy(*keys)
           .agg(F.sort_array(F.collect_list(F.struct("lag", "acf"))).alias("acf")))
    sd = F.sqrt(F.col("var_pop"))
    z = (F.col("value") - F.col("mean")) / F.when(sd > 0, sd).otherwise(F.lit(1.0))
    t = F.col("intercept") + F.col("slope") * F.col("i")
    per_series = stats.join(trend.select(*keys, "slope", "intercept"), keys).join(acf, keys, "left")
    figures = [c for c in per_series.columns if c not in keys]
    short, long = (
        with_figures(smoothed, per_series, keys, "i", figures)
        .select(*keys, "i", order, "value", "moving_avg", t.alias("trend"), (F.col("value") - t).alias("detrended"),
                z.alias("z"), (F.abs(z) > 2.5).alias("is_anomaly"), "n", "mean", "slope", "intercept", "acf")
        for smoothed in _smoothed(indexed, stats, keys, "i", "value"))
    return short.unionByName(long)


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from a mergeable sketch: keys, p, q.

    ``percentile_approx`` returns values of the data whose rank is within n / accuracy
    of the exact rank, merging per-task sketches rather than sorting.
    """
    q = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    return (df.groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, F.posexplode("_q").alias("_j", "q"))
            .withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_j") + 1))
            .select(*keys, "p", "q"))


def hourly_means(points: DataFrame, keys: list[str], ts: str = "ts", value: str = "value") -> DataFrame:
    """Mean value of each series per clock hour: keys, hour (hours since 1970), mean."""
    hour = F.floor(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts)) / 3600)
    return points.groupBy(*keys, hour.alias("hour")).agg(F.avg(value).alias("mean"))


def _varies(value: str) -> Column:
    """Whether values differ by more than the rounding of a mean of equal numbers."""
    low, high = F.min(value), F.max(value)
    return high - low > 1e-12 * F.greatest(F.abs(low), F.abs(high))


def driver_correlation(points: DataFrame, key: str, ts: str = "ts", value: str = "value") -> DataFrame:
    """Correlation of every series with the longest one, by hourly means over the hours that both have.

    The driver is the series with the most points, ties going to the smaller key. r is 0 with
    fewer than 2 shared hours or if either side is constant there.
    Output per other series: key, driver_id, n_hours, r.
    """
    sizes = points.groupBy(key).agg(F.count("*").alias("n"))
    longest = sizes.orderBy(F.desc("n"), key).select(key).first()
    driver = F.lit(longest[0] if longest else None).cast(dict(points.dtypes)[key])
    hours = hourly_means(points, [key], ts, value).persist()
    driving = hours.where(F.col(key) == driver).select("hour", F.col("mean").alias("driving"))
    shared = (hours.where(F.col(key) != driver).join(driving, "hour").groupBy(key)
              .agg(F.count("*").alias("n_hours"), (_varies("mean") & _varies("driving")).alias("_varies"),
                   F.regr_sxy("mean", "driving").alias("_xy"), F.regr_sxx("mean", "driving").alias("_xx"),
                   F.regr_syy("mean", "driving").alias("_yy")))
    r = F.when((F.col("n_hours") >= 2) & F.col("_varies"), F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.col("_xy") / (F.sqrt("_xx") * F.sqrt("_yy")))))
    return sizes.where(F.col(key) != driver).select(key).join(shared, key, "left").select(
        key, driver.alias("driver_id"), F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"),
        F.coalesce(r, F.lit(0.0)).alias("r"))
