"""Jobs on uploaded CSV files: parsing, typing, previews, profiles and the file catalog.

``upload_lines`` holds each uploaded file one physical line per row. Parsing happens
line by line on the executors (see ``tessera.operators.csv_text``); everything else is
grouped by (upload, column), so one very large upload is spread over many tasks by the
partial aggregations rather than handled by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.moments import describe_values
from tessera.functions.numeric import is_finite, parse_number
from tessera.operators import csv_text as csv
from tessera.operators.profile import histogram, top_values
from tessera.operators.regression import fit_curves, regression_metrics
from tessera.session import run_dir
from tessera.sources.tables import read_table

KEY = "upload_id"
PREVIEW_ROWS = 5
TOP_VALUES = 10
BINS = 22


def parsed_uploads(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Headers and kept data records of every upload (see ``csv_text.parse_lines``)."""
    lines = read_table(spark, base_dir, "upload_lines", [KEY, "line_no", "line"])
    return csv.parse_lines(lines, KEY)


def upload_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept record and header column: upload_id, line_no, col_index, col_name, cell."""
    _, records = parsed_uploads(spark, base_dir)
    return csv.cells_long(records, KEY)


def ingest_uploads(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the lines, write the cells table and the rejected uploads; return the written cells.

    ``out_dir/cells`` holds one row per kept record and header column;
    ``out_dir/rejected`` lists the uploads that have lines but no kept data record.
    """
    headers, records = csv.parse_lines(lines, KEY)
    records = records.persist()
    (csv.cells_long(records, KEY).sortWithinPartitions(KEY, "line_no")
     .write.parquet(f"{out_dir}/cells"))
    kept = records.select(KEY).distinct()
    # An upload without a header line has no columns, but is rejected like the others.
    (lines.select(KEY).distinct().join(headers, KEY, "left").join(kept, KEY, "left_anti")
     .select(KEY, F.coalesce(F.size("names"), F.lit(0)).alias("n_columns"), F.lit("no_data").alias("reason"))
     .write.parquet(f"{out_dir}/rejected"))
    records.unpersist()
    return spark.read.parquet(f"{out_dir}/cells")


def csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every uploaded file into a cells table in a fresh folder of the work folder."""
    lines = read_table(spark, base_dir, "upload_lines", [KEY, "line_no", "line"])
    return ingest_uploads(spark, lines, out_dir or run_dir(spark, "csv-ingest"))


def numeric_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric view of every parsed cell: upload_id, line_no, col_index, num."""
    return csv.with_numbers(upload_cells(spark, base_dir)).select(KEY, "line_no", "col_index", "num")


def upload_column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """numeric or categorical for every upload column, by its share of numeric cells."""
    return csv.column_kinds(csv.with_numbers(upload_cells(spark, base_dir)), KEY)


def preview(records: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` kept records of each upload with the upload's record count.

    ``row_number() <= rows`` is planned as a group limit that also runs before the
    shuffle, so a large upload sends only its first rows per task.
    Output: upload_id, line_no, n_records, cells.
    """
    counts = records.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_records"))
    w = Window.partitionBy(KEY).orderBy("line_no")
    first = records.select(KEY, "line_no", "cells").withColumn("_r", F.row_number().over(w)).where(
        F.col("_r") <= rows)
    return first.join(counts, KEY).select(KEY, "line_no", F.col("n_records").cast("long"), "cells")


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five kept records of each upload, in header order, with the record count."""
    _, records = parsed_uploads(spark, base_dir)
    return preview(records)


def numeric_profile(numbers: DataFrame) -> DataFrame:
    """Descriptive statistics of the numbers of every (upload, column) that has any."""
    values = numbers.where(F.col("num").isNotNull()).select(KEY, "col_index", F.col("num").alias("value"))
    return describe_values(values, [KEY, "col_index"])


def upload_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the numeric cells of every upload column, whatever its kind."""
    return numeric_profile(numeric_cells(spark, base_dir))


def categorical_top_values(numbered: DataFrame, kinds: DataFrame, top: int = TOP_VALUES) -> DataFrame:
    """Most frequent trimmed texts of every categorical column; a NULL cell counts as ''."""
    cat = kinds.where(F.col("kind") == "categorical").select(KEY, "col_index")
    vals = numbered.join(cat, [KEY, "col_index"], "left_semi").select(
        KEY, "col_index", F.coalesce(F.col("cell"), F.lit("")).alias("value"))
    return top_values(vals, [KEY, "col_index"], "value", top).select(
        KEY, "col_index", "value", F.col("n").cast("long"), "rank")


def upload_top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent values of each categorical upload column."""
    numbered = csv.with_numbers(upload_cells(spark, base_dir)).persist()
    return categorical_top_values(numbered, csv.column_kinds(numbered, KEY))


def pair_correlations(records: DataFrame) -> DataFrame:
    """Pearson r of every ordered pair of columns holding at least 2 numbers, per upload.

    Sums are taken over one triangle of pairs formed inside each record and mirrored.
    r is 0 with fewer than 2 joint records or zero variance on either side, also on
    the diagonal; a defined diagonal is 1.
    Output: upload_id, col_a, col_b, n_pairs, r.
    """
    sums = (csv.number_pairs(records, KEY).groupBy(KEY, "col_a", "col_b")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.regr_sxy("xb", "xa").alias("sxy"),
                 F.regr_sxx("xb", "xa").alias("sxx"), F.regr_syy("xb", "xa").alias("syy"))).persist()
    counts = sums.where(F.col("col_a") == F.col("col_b")).select(KEY, F.col("col_a").alias("_c"),
                                                                  F.col("n_pairs").alias("_n"))
    ok = counts.where(F.col("_n") >= 2)
    # Columns that never hold numbers in one record are pairs too, with no joint records.
    columns = ok.select(KEY, F.col("_c").alias("col_a"))
    tri = (columns.join(columns.withColumnRenamed("col_a", "col_b"), KEY).where("col_a <= col_b")
           .join(sums, [KEY, "col_a", "col_b"], "left").fillna(0, ["n_pairs"]))
    defined = (F.col("n_pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    raw_r = F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    r = tri.select(KEY, "col_a", "col_b", F.col("n_pairs").cast("long"),
                   F.when(defined, raw_r).otherwise(F.lit(0.0)).alias("r"))
    mirrored = r.where(F.col("col_a") != F.col("col_b")).select(
        KEY, F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n_pairs", "r")
    return r.unionByName(mirrored)


def upload_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric-bearing columns in each upload."""
    _, records = parsed_uploads(spark, base_dir)
    return pair_correlations(records)


def numeric_histograms(numbered: DataFrame, kinds: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bin counts of the numbers of every numeric column, empty bins included."""
    num_cols = kinds.where(F.col("kind") == "numeric").select(KEY, "col_index")
    values = (numbered.where(F.col("num").isNotNull()).join(num_cols, [KEY, "col_index"], "left_semi")
              .select(KEY, "col_index", "num"))
    return histogram(values, [KEY, "col_index"], "num", bins)


def upload_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-two equal-width bin counts for each numeric upload column."""
    numbered = csv.with_numbers(upload_cells(spark, base_dir)).persist()
    return numeric_histograms(numbered, csv.column_kinds(numbered, KEY))


def load_uploads(spark: SparkSession, uploads: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load every upload: parse, type, preview and summarise.

    Writes ``cells`` (kept records only, so uploads without data stay out), ``kinds``
    and ``preview`` below ``out_dir`` and returns one row per upload: upload_id,
    file_name, n_records, n_columns, n_numeric_columns, status (ok or no_data).
    """
    headers, records = csv.parse_lines(lines, KEY)
    records = records.persist()
    csv.cells_long(records, KEY).write.parquet(f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells")
    csv.column_kinds(csv.with_numbers(cells), KEY).write.parquet(f"{out_dir}/kinds")
    kinds = spark.read.parquet(f"{out_dir}/kinds")
    preview(records).write.parquet(f"{out_dir}/preview")
    n_records = records.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_records"))
    n_numeric = kinds.groupBy(KEY).agg(F.count_if(F.col("kind") == "numeric").alias("n_numeric_columns"))
    width = headers.select(KEY, F.size("names").alias("n_columns"))
    out = (uploads.select(KEY, "file_name").join(width, KEY, "left").join(n_records, KEY, "left")
           .join(n_numeric, KEY, "left"))
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("long")
    return out.select(KEY, "file_name", n.alias("n_records"),
                      F.coalesce(F.col("n_columns"), F.lit(0)).cast("int").alias("n_columns"),
                      F.when(n > 0, F.coalesce(F.col("n_numeric_columns"), F.lit(0))).otherwise(F.lit(0))
                      .cast("int").alias("n_numeric_columns"),
                      F.when(n > 0, F.lit("ok")).otherwise(F.lit("no_data")).alias("status"))


def upload_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every stored upload into a fresh folder of the work folder."""
    uploads = read_table(spark, base_dir, "uploads", [KEY, "file_name"]).distinct()
    lines = read_table(spark, base_dir, "upload_lines", [KEY, "line_no", "line"])
    return load_uploads(spark, uploads, lines, out_dir or run_dir(spark, "upload-dataset"))


def rejected_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads that yield no kept data record, and why.

    reason is ``no_lines`` (nothing stored), ``no_header`` (lines but no line 0),
    ``header_only`` (a header and no other line) or ``empty_records`` (every data line
    is empty or all-empty). Output: upload_id, file_name, n_lines, n_columns, reason.
    """
    headers, records = csv.parse_lines(lines, KEY)
    per_upload = lines.select(KEY, "line_no").distinct().groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("line_no") == 0).alias("_has_header"))
    kept = records.select(KEY).distinct()
    out = (uploads.select(KEY, "file_name").distinct().join(kept, KEY, "left_anti")
           .join(per_upload, KEY, "left").join(headers.select(KEY, F.size("names").alias("n_columns")), KEY, "left"))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    reason = (F.when(n_lines == 0, F.lit("no_lines"))
              .when(F.col("_has_header") == 0, F.lit("no_header"))
              .when(n_lines == 1, F.lit("header_only"))
              .otherwise(F.lit("empty_records")))
    return out.select(KEY, "file_name", n_lines.cast("long").alias("n_lines"),
                      F.coalesce(F.col("n_columns"), F.lit(0)).cast("int").alias("n_columns"), reason.alias("reason"))


def upload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored upload that yields no data record, with the reason."""
    uploads = read_table(spark, base_dir, "uploads", [KEY, "file_name"])
    lines = read_table(spark, base_dir, "upload_lines", [KEY, "line_no", "line"])
    return rejected_uploads(uploads, lines)


def version_changes(uploads: DataFrame, kinds: DataFrame) -> DataFrame:
    """What changed in the columns of each file from one of its uploads to the next.

    ``kinds`` lists the columns of the uploads that hold data (see ``csv_text.column_kinds``); other
    uploads are no versions. Uploads of one file name are ordered by time, then id. Columns are
    matched by name, and of a repeated name the first counts.
    Output: upload_id, previous_id, col_name, change (added, removed, kind_changed), old_kind, new_kind.
    """
    columns = kinds.groupBy(KEY, "col_name").agg(F.min_by("kind", "col_index").alias("kind"))
    order = Window.partitionBy("file_name").orderBy("uploaded_at", KEY)
    steps = (uploads.select(KEY, "file_name", "uploaded_at").join(columns.select(KEY).distinct(), KEY)
             .select(KEY, F.lag(KEY).over(order).alias("previous_id")).where(F.col("previous_id").isNotNull()))
    new = steps.join(columns, KEY).withColumnRenamed("kind", "new_kind")
    old = steps.join(columns.withColumnsRenamed({KEY: "previous_id", "kind": "old_kind"}), "previous_id")
    change = (F.when(F.col("old_kind").isNull(), "added").when(F.col("new_kind").isNull(), "removed")
              .otherwise("kind_changed"))
    return (new.join(old, [KEY, "previous_id", "col_name"], "full").where(~F.col("old_kind").eqNullSafe(F.col("new_kind")))
            .select(KEY, "previous_id", "col_name", change.alias("change"), "old_kind", "new_kind"))


def upload_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed columns of every file that was uploaded again under the same name."""
    uploads = read_table(spark, base_dir, "uploads", [KEY, "file_name", "uploaded_at"])
    return version_changes(uploads, upload_column_kinds(spark, base_dir).persist())


# The file catalog ---------------------------------------------------------------------

CATALOG_COLUMNS = ["file_name", KEY, "uploaded_at", "uploader", "n_versions"]


def merge_catalog(spark: SparkSession, batch: DataFrame, previous_dir: str | None, out_dir: str) -> DataFrame:
    """Upsert a batch of uploads into the catalog kept at ``previous_dir``; write it to ``out_dir``.

    The catalog has one row per file name (compared exactly): the current upload, the
    one with the latest ``uploaded_at`` and then the larger upload_id, and the number
    of uploads seen with that name. ``out_dir/seen`` records every upload id merged so
    far, so merging the same uploads again changes nothing, and merging batches one
    after another gives the same catalog as merging them all at once. The merge is
    one aggregation by file name over the previous catalog rows and the new uploads.
    Returns the written catalog.
    """
    cols = [KEY, "file_name", "uploaded_at", "uploader"]
    fresh = batch.select(*cols).distinct()
    if previous_dir:
        seen = spark.read.parquet(f"{previous_dir}/seen")
        fresh = fresh.join(seen, KEY, "left_anti")
        old = spark.read.parquet(f"{previous_dir}/current")
        seen_next = seen.unionByName(fresh.select(KEY))
    else:
        old = spark.createDataFrame([], "file_name string, upload_id long, uploaded_at timestamp_ntz, "
                                        "uploader string, n_versions long")
        seen_next = fresh.select(KEY)
    version = F.struct("uploaded_at", KEY, "uploader")
    rows = (old.select("file_name", version.alias("_v"), "n_versions")
            .unionByName(fresh.select("file_name", version.alias("_v"), F.lit(1).cast("long").alias("n_versions"))))
    current = rows.groupBy("file_name").agg(F.max("_v").alias("_v"), F.sum("n_versions").alias("n_versions"))
    (current.select("file_name", "_v.upload_id", "_v.uploaded_at", "_v.uploader",
                    F.col("n_versions").cast("long"))
     .write.parquet(f"{out_dir}/current"))
    seen_next.write.parquet(f"{out_dir}/seen")
    return spark.read.parquet(f"{out_dir}/current").select(*CATALOG_COLUMNS)


def upload_catalog_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every stored upload into a new catalog, then merge them again as a re-run.

    The second merge finds every upload already seen and leaves the catalog unchanged.
    """
    out_dir = out_dir or run_dir(spark, "upload-catalog")
    uploads = read_table(spark, base_dir, "uploads", [KEY, "file_name", "uploaded_at", "uploader"])
    merge_catalog(spark, uploads, None, f"{out_dir}/v1")
    return merge_catalog(spark, uploads, f"{out_dir}/v1", f"{out_dir}/v2")


def upload_regressions(spark: SparkSession, base_dir: str, x: str = "temperature", y: str = "demand",
                       out_dir: str | None = None) -> DataFrame:
    """The curve y = c0 + c1 x + c2 x^2 of every uploaded file that has both columns.

    Of a repeated column name the first counts. Records where both cells are numbers are fitted,
    in files with at least 3 different x. Below ``out_dir``, ``fitted`` holds the fitted value,
    residual and band of each such record, and ``left_out`` the other uploads and the reason.
    Output: upload_id, file_name, n, c0, c1, c2, r2, rmse, mae.
    """
    out_dir = out_dir or run_dir(spark, "upload-regressions")
    uploads = read_table(spark, base_dir, "uploads", [KEY, "file_name"])
    headers, records = parsed_uploads(spark, base_dir)

    def number(name: str) -> Column:
        return parse_number(F.get("cells", F.array_position("names", name) - 1), trimmed=True).alias(name)

    has_both = F.array_contains("names", x) & F.array_contains("names", y)
    pairs = (records.where(has_both).select(KEY, "line_no", number(x), number(y))
             .where(is_finite(F.col(x)) & is_finite(F.col(y))).join(uploads, KEY, "left_semi").persist())
    curves = fit_curves(pairs, [KEY], x, y).checkpoint()
    value = F.col("c0") + F.col("c1") * F.col(x) + F.col("c2") * F.col(x) * F.col(x)
    scored = (pairs.join(curves, KEY).withColumn("y_pred", value).withColumn("residual", F.col(y) - F.col("y_pred"))
              .select(KEY, "line_no", x, y, "y_pred", "residual"))
    metrics = regression_metrics(scored, y, by=[KEY]).checkpoint()
    half = F.lit(1.96) * F.col("rmse")
    (scored.join(metrics.select(KEY, "rmse"), KEY)
     .select(*scored.columns, (F.col("y_pred") - half).alias("y_lower"), (F.col("y_pred") + half).alias("y_upper"))
     .write.parquet(f"{out_dir}/fitted"))
    pairs.unpersist()
    reason = (F.when(F.col("names").isNull(), "no_header").when(~has_both, "no_column")
              .otherwise("fewer_than_3_x"))
    (uploads.join(headers, KEY, "left").join(curves, KEY, "left_anti").select(KEY, "file_name", reason.alias("reason"))
     .write.parquet(f"{out_dir}/left_out"))
    return uploads.join(curves, KEY).join(metrics, KEY).select(KEY, "file_name", "n", "c0", "c1", "c2", "r2", "rmse", "mae")
