"""The CSV feed format: header line, every cell quoted, a backslash before
'"' and '\\' inside a cell, null as an empty quoted cell, and the measurement
as one-key JSON. Spark's CSV writer and reader speak this dialect with the
options below, so files are written and read by Spark itself, split across
tasks, one file per partition, each with its own header line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemask.schema import READING_COLUMNS

# A null marker that never occurs in feed text, so the reader keeps blank
# cells as '' and only missing cells (a short line) become null.
_NO_NULL = "\u0000"

WRITE_OPTIONS = {
    "header": "true", "quoteAll": "true", "quote": '"', "escape": "\\",
    "charToEscapeQuoteEscaping": "\\", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": "",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": "\\", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NO_NULL, "emptyValue": "", "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record", "columnPruning": "false",
    "enforceSchema": "false",  # a file with another header fails instead of being read by position
}

#: A cell may hold line breaks, so one task reads a whole file; more rows go to further files.
ROWS_PER_FILE = 200_000


def export_cells(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 15 reading columns as feed text cells (null stays null): numbers
    as decimal text that reads back as the same value, the measurement as a
    JSON object with one member per non-null branch holding its non-null
    leaves."""
    cells = []
    for c in READING_COLUMNS:
        if c == "unitModel":
            cells.append(F.to_json(F.col(c)).alias(c))
        else:
            cells.append(F.col(c).cast("string").alias(c))
    return readings.select(*keep, *cells)


def _quoted(c: Column) -> Column:
    escaped = F.regexp_replace(F.coalesce(c, F.lit("")), r'([\\"])', r"\\$1")
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def line_of(cells: Sequence[Column]) -> Column:
    """One feed line from text cells, as the writer formats it."""
    return F.concat_ws(",", *[_quoted(c) for c in cells])


def export_lines(readings: DataFrame) -> DataFrame:
    """``id`` (raw) and ``line``, the reading's feed line."""
    cells = export_cells(readings)
    return cells.select("id", line_of([F.col(c) for c in READING_COLUMNS]).alias("line"))


def write_feed_files(cells: DataFrame, path: str) -> None:
    """Write text cells as feed CSV files of at most ROWS_PER_FILE rows (overwriting the folder)."""
    (cells.select(*READING_COLUMNS).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
     .options(**WRITE_OPTIONS).csv(path))


def header_of(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Column names of a feed file (or of files sharing one header)."""
    return spark.read.options(header="true", quote='"', escape="\\").csv(path).columns


def files_by_header(spark: SparkSession, folder: str) -> list[list[str]]:
    """The feed files of a folder in groups that share one header line. Headers are found by all tasks at once."""
    lines = spark.read.text(folder).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
                                           F.monotonically_increasing_id().alias("place"))
    headers = lines.filter("at = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [row["files"] for row in groups.collect()]


def read_feed_files(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read feed CSV files that share one header; columns are found by name.

    Blank cells stay '', cells missing from a short line are null, and a line
    with the wrong number of cells is flagged in ``extra_cells`` (non-null).
    Columns absent from the header are added later by
    :func:`telemask.sources.feed.with_default_columns`. Where no cell holds a line
    break, ``multi_line=False`` lets several tasks read one large file.
    """
    names = header_of(spark, path[0] if isinstance(path, list) else path)
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names]
                          + [T.StructField("_corrupt_record", T.StringType(), True)])
    df = spark.read.options(**READ_OPTIONS | {"multiLine": str(multi_line).lower()}).schema(schema).csv(path)
    return df.withColumnRenamed("_corrupt_record", "extra_cells")
