"""CSV text held one physical line per row, parsed into records and cells on Spark.

Uploaded files arrive as rows of (file id, line number, line). Every line is split by a
single JVM regular expression, so parsing stays inside whole-stage code generation and
spreads over as many tasks as there are lines; no file is ever gathered into one task.
A cell is the text between commas outside double quotes; a cell that starts with quoted
text loses the quotes, and a doubled quote inside becomes one quote. Quotes never span
lines in this layout, so each line is one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_number, trim_space

# Quoted text, written as an unrolled loop with possessive repeats, which the JVM matches
# without recursion, so cells of any length cannot overflow the stack.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'

# One cell after its leading comma: quoted text and what follows it up to the next comma,
# or else any text without a comma. The line is given a leading comma so that no match is
# empty (an empty first cell would otherwise be skipped).
CELL_PATTERN = rf",(\s*+{QUOTED}[^,]*+|[^,]*+)"

# The parts of a cell that starts with quoted text.
QUOTED_CELL = rf"(?s)\A(\s*+)({QUOTED})(.*+)\z"

# A record all of whose cells are empty, before anything is trimmed.
EMPTY_RECORD = r'\A(?:"")?+(?:,(?:"")?+)*+\z'

# One carriage return at the very end of a line, and a byte-order mark before the header.
TRAILING_CR = r"\r\z"
LEADING_BOM = "^\ufeff"


def unquote(token: Column) -> Column:
    """Take the quotes off the quoted text that a cell starts with, and undouble those inside."""
    before, quoted, after = (F.regexp_extract(token, QUOTED_CELL, i) for i in (1, 2, 3))
    inner = F.replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit('""'), F.lit('"'))
    return F.when(token.contains('"') & token.rlike(QUOTED_CELL), F.concat(before, inner, after)).otherwise(token)


def split_cells(line: Column) -> Column:
    """The cells of one CSV line as an array of raw (untrimmed) strings."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)
    return F.transform(tokens, unquote)


def clean_cell(cell: Column) -> Column:
    """Trimmed cell text, NULL when nothing is left."""
    t = trim_space(cell)
    return F.when(F.length(t) > 0, t)


def parse_lines(lines: DataFrame, file_key: str = "upload_id", line_no: str = "line_no",
                line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Headers and kept data records of every file.

    Repeats of (file, line number) are exact copies and count once (removed with a
    hash-based ``distinct``). Line 0 is the header: a trailing
    carriage return and a leading byte-order mark are removed and its names are kept
    verbatim. Every other line is a data record; one whose cells are all empty is dropped,
    but white space keeps it. Cells are then trimmed (empty ones become NULL), those past
    the header width are dropped and missing ones are NULL.

    Returns ``headers`` (file_key, names) and ``records`` (file_key, line_no, cells,
    names), where ``cells`` has exactly the header's width. The join to the header
    table is an equi-join on the file key; that table has one row per file, so adaptive
    execution broadcasts it when its measured size allows and otherwise splits skewed
    files across tasks.
    """
    distinct = lines.select(file_key, line_no, line).distinct()
    text = F.regexp_replace(F.col(line), TRAILING_CR, "")
    headers = (distinct.where(F.col(line_no) == 0)
               .select(file_key, split_cells(F.regexp_replace(text, LEADING_BOM, "")).alias("names")))
    raw = (distinct.where((F.col(line_no) > 0) & ~text.rlike(EMPTY_RECORD))
           .select(file_key, line_no, F.transform(split_cells(text), clean_cell).alias("_cells")))
    width = F.size("names")
    records = raw.join(headers, file_key).select(
        file_key, line_no,
        F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(F.col("_cells"), i)).alias("cells"),
        "names")
    return headers, records


def cells_long(records: DataFrame, file_key: str = "upload_id", line_no: str = "line_no") -> DataFrame:
    """One row per record and header position: file_key, line_no, col_index, col_name, cell."""
    return (records.select(file_key, line_no, F.posexplode(F.arrays_zip("names", "cells")).alias("col_index", "_z"))
            .select(file_key, line_no, F.col("col_index").cast("int"), F.col("_z.names").alias("col_name"),
                    F.col("_z.cells").alias("cell")))


def with_numbers(cells: DataFrame, cell: str = "cell", out: str = "num") -> DataFrame:
    """Add ``out``: the value of a cell written as a plain decimal number, else NULL."""
    return cells.withColumn(out, parse_number(F.col(cell), trimmed=True))


def column_kinds(numbered: DataFrame, file_key: str = "upload_id", share: tuple[int, int] = (7, 10)) -> DataFrame:
    """Per file and header position: n_cells, n_numeric and the kind.

    A column is numeric when strictly more than 7/10 of its cells (NULL cells included)
    are numbers, compared in integers as 10 * n_numeric > 7 * n_cells.
    """
    num, den = share
    counts = numbered.groupBy(file_key, "col_index", "col_name").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count("num").alias("n_numeric"))
    kind = F.when(F.lit(den) * F.col("n_numeric") > F.lit(num) * F.col("n_cells"), F.lit("numeric")).otherwise(
        F.lit("categorical"))
    return counts.select(file_key, "col_index", "col_name", F.col("n_cells").cast("long"),
                         F.col("n_numeric").cast("long"), kind.alias("kind"))


def number_pairs(records: DataFrame, file_key: str = "upload_id") -> DataFrame:
    """Every pair of header positions a <= b of each record where both cells are numbers.

    The pairs are formed inside each record (no self-join), so the following
    aggregation combines them map-side before anything is shuffled.
    Output: file_key, col_a, col_b, xa, xb.
    """
    nums = records.select(file_key, F.transform("cells", lambda c: parse_number(c, trimmed=True)).alias("_x"))
    a = nums.select(file_key, "_x", F.posexplode("_x").alias("col_a", "xa")).where(F.col("xa").isNotNull())
    return (a.select(file_key, "col_a", "xa", F.posexplode("_x").alias("col_b", "xb"))
            .where((F.col("col_b") >= F.col("col_a")) & F.col("xb").isNotNull())
            .select(file_key, F.col("col_a").cast("int"), F.col("col_b").cast("int"), "xa", "xb"))
