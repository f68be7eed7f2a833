"""Policy-driven anonymization of readings and owner profiles.

A policy is a list of :class:`Rule` objects, each naming a column (or a dotted
path into ``unitModel``) and a technique. :func:`apply_policy` turns the whole
policy into ONE projection of built-in expressions, so it runs the same way in
batch and in Structured Streaming, adds no shuffle, and lets Catalyst prune
columns a downstream query never reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemask.functions import privacy as P
from telemask.functions.unit_model import rebuild_unit_model

TECHNIQUES = ("hash", "salted_hash", "redact", "mask", "coarsen", "noise",
              "nullify", "keep_last", "city_only")


@dataclass(frozen=True)
class Rule:
    """One anonymization rule: ``technique`` applied to the column at ``path``."""

    path: str
    technique: str
    width_ms: int | None = None
    amplitude: float | None = None
    token: str | None = None
    keep_last: int | None = None
    salt: str | None = None

    def __post_init__(self):
        if self.technique not in TECHNIQUES:
            raise ValueError(f"unknown technique {self.technique!r} for {self.path}")


# The default reading policy of the batch and streaming jobs: hash the three
# identifiers, redact the manufacturer, mask the house number, truncate the
# three top-level times to the hour and add noise of half-width 0.5 to the
# two air-quality levels and the temperature value.
DEFAULT_READING_POLICY: tuple[Rule, ...] = (
    Rule("id", "hash"),
    Rule("serialNumber", "hash"),
    Rule("userId", "hash"),
    Rule("manufacturer", "redact", token=P.REDACTED),
    Rule("location", "mask", token=P.MASK_TOKEN),
    Rule("lastUpdated", "coarsen", width_ms=P.HOUR_MS),
    Rule("createdAt", "coarsen", width_ms=P.HOUR_MS),
    Rule("updatedAt", "coarsen", width_ms=P.HOUR_MS),
    Rule("unitModel.AirQuality.co2Level", "noise", amplitude=0.5),
    Rule("unitModel.AirQuality.vocLevel", "noise", amplitude=0.5),
    Rule("unitModel.Temperature.value", "noise", amplitude=0.5),
)


def _technique(rule: Rule, dtype: str, secret: str | None, key_cols: Sequence[str]):
    """The Column -> Column function a rule stands for."""
    t = rule.technique
    if t == "hash":
        return P.pseudonymize
    if t == "salted_hash":
        return lambda c: P.salted_pseudonymize(c, rule.salt or "")
    if t == "redact":
        return lambda c: P.redact(rule.token if rule.token is not None else P.REDACTED)
    if t == "mask":
        return lambda c: P.mask_first_token(c, rule.token if rule.token is not None else P.MASK_TOKEN)
    if t == "coarsen":
        return lambda c: P.coarsen(c, int(rule.width_ms or P.HOUR_MS))
    if t == "noise":
        amp = 0.5 if rule.amplitude is None else float(rule.amplitude)
        if secret is not None:
            return lambda c: P.keyed_noise(c, secret, rule.path, *key_cols, amplitude=amp)
        return lambda c: P.uniform_noise(c, amp)
    if t == "nullify":
        return lambda c: P.nullify(dtype)
    if t == "keep_last":
        return lambda c: P.keep_last_chars(c, int(rule.keep_last if rule.keep_last is not None else 4),
                                           rule.token if rule.token is not None else "*")
    if t == "city_only":
        return lambda c: P.after_first_separator(c, ", ", P.MASK_TOKEN)
    raise ValueError(t)


def apply_policy(df: DataFrame, rules: Iterable[Rule], *, secret: str | None = None,
                 key_cols: Sequence[str] = ("id", "lastUpdated")) -> DataFrame:
    """Apply every rule in one projection; row count, column order, types and
    extra columns are kept.

    With ``secret`` the noise of each leaf is a keyed draw from the secret, the
    raw values of ``key_cols`` and the leaf path, so output is reproducible;
    without it, noise comes from ``rand()``. Every rule reads the raw input
    columns, never another rule's output.
    """
    top: dict[str, Column] = {}
    nested: dict[str, dict[str, dict[str, object]]] = {}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for rule in rules:
        parts = rule.path.split(".")
        if len(parts) == 1:
            if rule.path not in types:
                raise ValueError(f"policy names unknown column {rule.path!r}")
            fn = _technique(rule, types[rule.path], secret, key_cols)
            top[rule.path] = fn(F.col(rule.path))
        elif len(parts) == 3:
            root, branch, leaf = parts
            struct_type = df.schema[root].dataType
            leaf_type = struct_type[branch].dataType[leaf].dataType.simpleString()
            fn = _technique(rule, leaf_type, secret, key_cols)
            nested.setdefault(root, {}).setdefault(branch, {})[leaf] = fn
        else:
            raise ValueError(f"unsupported path {rule.path!r}")
    for root, leaf_exprs in nested.items():
        top[root] = rebuild_unit_model(F.col(root), leaf_exprs)
    return df.withColumns(top)


def anonymize_readings(df: DataFrame, *, secret: str | None = None) -> DataFrame:
    """The default reading policy (hash, redact, mask, truncate, noise)."""
    return apply_policy(df, DEFAULT_READING_POLICY, secret=secret)


def anonymize_unit_model(df: DataFrame) -> DataFrame:
    """Only the union part of the default policy: noise on the three leaves."""
    return apply_policy(df, [r for r in DEFAULT_READING_POLICY if r.path.startswith("unitModel.")])


def salted_ids(df: DataFrame, salt: str) -> DataFrame:
    """Hash the three identifiers with a secret salt."""
    return apply_policy(df, [Rule(c, "salted_hash", salt=salt) for c in ("id", "serialNumber", "userId")])


def paths_of(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of all columns and nested fields."""
    out = []
    for field in schema.fields:
        out.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            out += paths_of(field.dataType, f"{prefix}{field.name}.")
    return out


def rules_from_table(policy: DataFrame, target_table: str, schema: T.StructType) -> list[Rule]:
    """The enabled rules of a policy table for one target table, in rule order.

    A path has one rule, its latest, and every path must lie in ``schema``; so
    no more rules than the target has fields are ever read on the driver.
    """
    own = policy.filter((F.col("target_table") == target_table) & F.col("enabled"))
    known = F.col("column_path").isin(paths_of(schema))
    if unknown := own.filter(~known).select("column_path").first():
        raise ValueError(f"the policy for {target_table} names an unknown column: {unknown[0]}")
    latest = own.filter(known).groupBy("column_path").agg(F.max_by(F.struct("*"), "rule_id").alias("rule"))
    rows = latest.select("rule.*").orderBy("rule_id").collect()
    return [Rule(r["column_path"], r["technique"], width_ms=r["width_ms"], amplitude=r["amplitude"],
                 token=r["token"], keep_last=r["keep_last"]) for r in rows]
