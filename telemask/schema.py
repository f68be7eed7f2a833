"""The sensor reading data model, defined once.

A reading is one device report: identity, owner, state and one measurement.
The measurement is a five-way tagged union, stored in Spark as a struct of
five nullable branch structs; a valid reading has exactly the branch that its
``sensorType`` names. Every encoding in this package (Parquet, JSON, CSV,
Avro) is driven from the tables in this module.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Branches of the measurement union, in schema (and Avro union index) order:
# (branch name, sensorType tag, leaves as (name, Spark type, default)).
BRANCHES: tuple[tuple[str, str, tuple[tuple[str, T.DataType, object], ...]], ...] = (
    ("AirQuality", "airQuality", (("co2Level", T.DoubleType(), 0.0),
                                  ("vocLevel", T.DoubleType(), 0.0),
                                  ("unit", T.StringType(), "ppm"))),
    ("Humidity", "humidity", (("value", T.DoubleType(), 0.0),
                              ("unit", T.StringType(), "%"))),
    ("LightIntensity", "light", (("value", T.DoubleType(), 0.0),
                                 ("unit", T.StringType(), "lux"))),
    ("Motion", "motion", (("detected", T.BooleanType(), False),
                          ("timestamp", T.LongType(), 0))),
    ("Temperature", "temperature", (("value", T.DoubleType(), 0.0),
                                    ("unit", T.StringType(), "C"))),
)

BRANCH_NAMES = tuple(b[0] for b in BRANCHES)
SENSOR_TYPES = tuple(b[1] for b in BRANCHES)
BRANCH_BY_TYPE = {b[1]: b[0] for b in BRANCHES}

# Leaves that carry the primary measurement of each sensor type (motion has none).
PRIMARY_LEAF = {
    "airQuality": ("AirQuality", "co2Level"),
    "humidity": ("Humidity", "value"),
    "light": ("LightIntensity", "value"),
    "temperature": ("Temperature", "value"),
}

# Leaves noised by the default anonymization policy.
NOISED_PATHS = (
    "unitModel.AirQuality.co2Level",
    "unitModel.AirQuality.vocLevel",
    "unitModel.Temperature.value",
)

UNIT_MODEL_TYPE = T.StructType([
    T.StructField(name, T.StructType([T.StructField(leaf, dtype, True) for leaf, dtype, _ in leaves]), True)
    for name, _, leaves in BRANCHES
])

# The 15 reading columns in source order: (name, type, nullable in a valid reading).
READING_FIELDS: tuple[tuple[str, T.DataType, bool], ...] = (
    ("id", T.StringType(), False),
    ("serialNumber", T.StringType(), False),
    ("sensorType", T.StringType(), False),
    ("model", T.StringType(), False),
    ("userId", T.StringType(), False),
    ("location", T.StringType(), False),
    ("unitModel", UNIT_MODEL_TYPE, False),
    ("status", T.StringType(), False),
    ("lastUpdated", T.LongType(), False),
    ("batteryLevel", T.DoubleType(), True),
    ("connectivity", T.StringType(), False),
    ("manufacturer", T.StringType(), True),
    ("firmwareVersion", T.StringType(), True),
    ("createdAt", T.LongType(), False),
    ("updatedAt", T.LongType(), False),
)

READING_COLUMNS = tuple(f[0] for f in READING_FIELDS)
TEXT_COLUMNS = ("id", "serialNumber", "sensorType", "model", "userId", "location", "status", "connectivity")
TIME_COLUMNS = ("lastUpdated", "createdAt", "updatedAt")
OPTIONAL_TEXT_COLUMNS = ("manufacturer", "firmwareVersion")
ID_COLUMNS = ("id", "serialNumber", "userId")

# Every field is nullable in Spark: raw data may break the domain rules, and
# validation, not the reader, decides what to do about it.
READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in READING_FIELDS])

# Values of absent status and connectivity columns.
COLUMN_DEFAULTS = {"status": "active", "connectivity": "online"}
# Cells of the columns that a CSV feed file may leave out.
CELL_DEFAULTS = COLUMN_DEFAULTS | {"lastUpdated": "0", "createdAt": "0", "updatedAt": "0",
                                   "batteryLevel": "", "manufacturer": "", "firmwareVersion": ""}

# Flat projection of the union used in query results.
FLAT_UNIT_MODEL_COLUMNS: tuple[str, ...] = ("unitModel_branches",) + tuple(
    f"unitModel_{name}_{leaf}" for name, _, leaves in BRANCHES for leaf, _, _ in leaves
)
FLAT_READING_COLUMNS: tuple[str, ...] = (
    READING_COLUMNS[:6] + FLAT_UNIT_MODEL_COLUMNS + READING_COLUMNS[7:]
)


def avro_schema() -> dict:
    """The reading schema as an Avro record, for message producers and consumers."""
    avro_types = {T.StringType(): "string", T.LongType(): "long",
                  T.DoubleType(): "double", T.BooleanType(): "boolean"}

    def branch_record(name, leaves):
        return {"type": "record", "name": name,
                "fields": [{"name": leaf, "type": avro_types[dtype]} for leaf, dtype, _ in leaves]}

    fields = []
    for name, dtype, nullable in READING_FIELDS:
        if name == "unitModel":
            fields.append({"name": name, "type": [branch_record(b, lv) for b, _, lv in BRANCHES]})
        elif nullable:
            fields.append({"name": name, "type": ["null", avro_types[dtype]], "default": None})
        else:
            fields.append({"name": name, "type": avro_types[dtype]})
    return {"type": "record", "name": "SensorReading", "namespace": "telemetry", "fields": fields}


def avro_schema_json() -> str:
    return json.dumps(avro_schema())
