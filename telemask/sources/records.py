"""Readings from typed records held by an application (for example the sample
readings of a demo), with the schema's field defaults applied."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from telemask.schema import BRANCH_NAMES, COLUMN_DEFAULTS, READING_COLUMNS, READING_SCHEMA, TIME_COLUMNS

# Field defaults of a reading record: status and connectivity as in the feed,
# times 0 (a reproducible stand-in for "now").
RECORD_DEFAULTS = {**COLUMN_DEFAULTS, **{c: 0 for c in TIME_COLUMNS}}


def _record(r: Mapping) -> dict:
    out = {c: r.get(c, RECORD_DEFAULTS.get(c)) for c in READING_COLUMNS}
    um = out["unitModel"]
    if um is not None:
        out["unitModel"] = {b: um.get(b) for b in BRANCH_NAMES}
    return out


def readings_from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """A readings DataFrame from records (mappings with the reading's field
    names; absent fields take their defaults). Meant for small, application
    held data; tables belong in files."""
    return spark.createDataFrame([_record(r) for r in records], READING_SCHEMA)
