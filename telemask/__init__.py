"""telemask: anonymize and analyse IoT sensor telemetry on Spark.

Readings arrive as files or messages (CSV, JSON, Avro), are normalized into one
nested schema, anonymized by a column policy in batch or Structured Streaming,
stored as Parquet, and summarized in fleet reports.
"""

__version__ = "0.1.0"
