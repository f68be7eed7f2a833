"""Stored tables that are replaced as a whole, in one step.

A stored table is a catalog table over a Parquet folder. New contents are written
to a folder of their own, and the table is then pointed at it. Until that one step
succeeds readers see the former contents, so a run that fails changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_stored_table(spark: SparkSession, table: str, folder: str) -> None:
    """Name the Parquet folder ``folder`` as the catalog table ``table``."""
    spark.catalog.createTable(table, path=folder, source="parquet")


def location(spark: SparkSession, table: str) -> str:
    """The folder that a stored table reads."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]


def replace_stored_table(rows: DataFrame, table: str, folder: str) -> str:
    """Write ``rows`` (which may come from the table itself) to the new folder
    ``folder`` and make them the table's contents. Returns the former folder,
    which stays for the caller to remove."""
    spark = rows.sparkSession
    former = location(spark, table)
    rows.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return former
