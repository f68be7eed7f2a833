"""Audit of an anonymized table against the policy: values that a rule should have changed but did not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from telemask.operators.anonymize import paths_of


def _broken(rule: Row, value: Column) -> Column | None:
    """Whether a value shows that the rule was not applied; None if the value alone cannot tell."""
    if rule["technique"] == "hash":
        return (F.length(value) != 64) | ~value.rlike("^[0-9a-f]*$")
    if rule["technique"] == "redact":
        return ~value.eqNullSafe(F.lit(rule["token"]))
    if rule["technique"] == "mask":
        return F.substring_index(value, " ", 1) != F.lit(rule["token"])
    if rule["technique"] == "coarsen":
        return value % F.lit(rule["width_ms"]).cast("bigint") != 0
    return None


def _values(df: DataFrame, paths: list[str]) -> DataFrame:
    """(path, value) for each of several numeric fields, without null and NaN."""
    cells = F.explode(F.array(*[F.struct(F.lit(p).alias("path"), F.col(p).cast("double").alias("value")) for p in paths])).alias("c")
    return df.select(cells).select("c.*").filter("value is not null and not isnan(value)")


def policy_audit(written: DataFrame, raw: DataFrame, policy: DataFrame, target_table: str) -> DataFrame:
    """One row per rule for ``target_table``, disabled ones too: how many values of the written table it
    concerns (``checked``), and how many of them it left as they were (``violations``).

    Noise is checked against all raw values of the same field. Techniques that leave no trace in a value have
    null violations, rules for a column that the table lacks null in both. Every rule is read on the driver.
    """
    spark, known = written.sparkSession, set(paths_of(written.schema))
    rules = policy.filter(F.col("target_table") == target_table).orderBy("rule_id").collect()
    counts, noised = [F.count("*").alias("rows")], sorted({r["column_path"] for r in rules if r["technique"] == "noise"} & known)
    for i, rule in enumerate(rules):
        if rule["column_path"] in known and rule["technique"] != "noise":
            value = F.col(rule["column_path"])
            counts.append((F.count("*") if rule["technique"] == "redact" else F.count(value)).alias(f"checked_{i}"))
            if (broken := _broken(rule, value)) is not None:
                counts.append(F.count_if(broken).alias(f"violations_{i}"))
    found = written.agg(*counts).first().asDict()
    if noised:
        values, same = _values(written, noised), _values(raw, noised).distinct()
        checked = {r["path"]: r["count"] for r in values.groupBy("path").count().collect()}
        left = {r["path"]: r["count"] for r in values.join(same, ["path", "value"], "left_semi").groupBy("path").count().collect()}
        for i, rule in enumerate(rules):
            if rule["technique"] == "noise" and rule["column_path"] in known:
                found |= {f"checked_{i}": checked.get(rule["column_path"], 0), f"violations_{i}": left.get(rule["column_path"], 0)}
    rows = [(r["rule_id"], r["column_path"], r["technique"], r["enabled"], found.get(f"checked_{i}"), found.get(f"violations_{i}")) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, "rule_id bigint, column_path string, technique string, enabled boolean, checked bigint, violations bigint")
