"""Right to erasure: take owners who withdrew out of the stored anonymized readings.

The stored table holds only hashed owner ids, so requests are matched by hash.
Rows that stay are copied as they are stored: nothing is anonymized again, and
noised values keep their noise.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.functions.unit_model import flatten_readings
from telemask.plans.jobs import anonymize_to_table
from telemask.plans.privacy import readings
from telemask.schema import READING_COLUMNS
from telemask.session import scratch_path
from telemask.sources.stored import create_stored_table, replace_stored_table
from telemask.sources.tables import read_table


@dataclass(frozen=True)
class Erasure:
    #: userId (hashed) and readings_erased, one row per request, 0 included.
    receipts: DataFrame
    #: Where the table's former files lie. They still hold the erased readings
    #: until the caller removes them.
    former_folder: str


def withdrawn_owners(owners: DataFrame) -> DataFrame:
    """Hashed ids of owners who refuse the use of their readings (a missing answer is no refusal)."""
    return owners.filter("not consent_research").select(P.pseudonymize("user_id").alias("userId"))


def erase_owners(table: str, requests: DataFrame, folder: str) -> Erasure:
    """Remove all readings of the requested owners from a stored table.

    ``requests`` has hashed ids in ``userId``; repeated ones count once. The
    survivors and the receipts are written below the new folder ``folder``, and
    the table then changes in one step: a run that fails leaves it as it was, and
    can be repeated with another folder. Readings without an owner stay.
    """
    spark = requests.sparkSession
    rows, asked = spark.table(table), requests.filter("userId is not null").select("userId").distinct()
    erased = rows.join(asked, "userId", "left_semi").groupBy("userId").agg(F.count("*").alias("n"))
    receipts = asked.join(erased, "userId", "left").select("userId", F.coalesce("n", F.lit(0)).cast("bigint").alias("readings_erased"))
    receipts.write.parquet(f"{folder}/receipts")
    former = replace_stored_table(rows.join(asked, "userId", "left_anti").select(*rows.columns), table, f"{folder}/readings")
    return Erasure(spark.read.schema(receipts.schema).parquet(f"{folder}/receipts"), former)


def erase_withdrawn_owners(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Store the anonymized readings, erase those of all owners who withdrew, and return what the stored table then holds."""
    table, work = table or f"anonymized_readings_{uuid.uuid4().hex[:12]}", scratch_path(spark, "erasure")
    anonymize_to_table(readings(spark, base_dir), f"{work}/anonymized")
    create_stored_table(spark, table, f"{work}/anonymized")
    erase_owners(table, withdrawn_owners(read_table(spark, base_dir, "owners")), f"{work}/erased")
    return flatten_readings(spark.table(table).select(*READING_COLUMNS))
