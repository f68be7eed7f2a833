"""Load feed files into a stored anonymized table, file by file.

The table has one partition per file. A file that is delivered again, corrected,
replaces its own partition and no other, so loading it twice changes nothing.
Rejected lines are kept in the same partition with their reason and line number,
but without any cell, and are replaced with it. So a corrected file of which no
line is accepted also removes what its earlier delivery stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemask.operators.anonymize import anonymize_readings
from telemask.schema import READING_COLUMNS, READING_SCHEMA
from telemask.sources.feed import normalize_feed_lines

LOADED_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line_no", T.LongType()), *READING_SCHEMA.fields,
                              T.StructField("reason", T.StringType()), T.StructField("file_name", T.StringType())])


def load_files(lines: DataFrame, table_folder: str, without_lines: list[str] | None = None) -> None:
    """Put delivered files into the table in place of what came from the same files before.

    ``lines`` holds all lines of every delivered file. A file that arrived without
    any line is named in ``without_lines``, and loses its rows too.
    """
    judged = normalize_feed_lines(lines, keep=("line_id", "line_no", "file_name"))
    loaded = anonymize_readings(judged)
    accepted = F.col("reason").isNull()
    rows = loaded.select(*[(F.when(accepted, F.col(f.name)) if f.name in READING_COLUMNS else F.col(f.name)).cast(f.dataType).alias(f.name)
                           for f in LOADED_SCHEMA.fields])
    if without_lines:
        rows = rows.unionByName(lines.sparkSession.createDataFrame([(name, "no_lines") for name in without_lines], "file_name string, reason string"),
                                allowMissingColumns=True)
    # Rebalancing gives each file few, evenly filled output files, also if one file has most of the lines.
    (rows.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(table_folder))


def loaded_readings(spark: SparkSession, table_folder: str) -> DataFrame:
    """The stored readings with the line and file each came from."""
    return (spark.read.schema(LOADED_SCHEMA).parquet(table_folder).filter("reason is null")
            .select("line_id", "file_name", *READING_COLUMNS))


def rejected_lines(spark: SparkSession, table_folder: str) -> DataFrame:
    """Lines of the loaded files that are no readings: file_name, line_no, line_id, reason."""
    return (spark.read.schema(LOADED_SCHEMA).parquet(table_folder).filter("reason is not null and line_id is not null")
            .select("file_name", "line_no", "line_id", "reason"))
