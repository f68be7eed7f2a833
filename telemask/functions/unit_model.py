"""Functions over the measurement union (``unitModel``)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemask.schema import BRANCHES, FLAT_UNIT_MODEL_COLUMNS, READING_COLUMNS


def branch_list(um: Column) -> Column:
    """The non-null branches comma-joined in schema order: '' when none is set,
    null when the union itself is null."""
    names = [F.when(um[name].isNotNull(), F.lit(name)) for name, _, _ in BRANCHES]
    return F.when(um.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(",", *names))


def branch_count(um: Column) -> Column:
    """How many branches are set (0 for a null union)."""
    return sum((um[name].isNotNull().cast("int") for name, _, _ in BRANCHES), F.lit(0))


def flat_unit_model(um: Column) -> list[Column]:
    """The union as flat columns ``unitModel_<Branch>_<leaf>`` plus ``unitModel_branches``."""
    cols = [branch_list(um).alias("unitModel_branches")]
    for name, _, leaves in BRANCHES:
        for leaf, _, _ in leaves:
            cols.append(um[name][leaf].alias(f"unitModel_{name}_{leaf}"))
    return cols


def flatten_readings(df: DataFrame, unit_model: str = "unitModel") -> DataFrame:
    """Replace the nested union column by its flat projection, keeping column order."""
    out = []
    for c in df.columns:
        if c == unit_model:
            out.extend(flat_unit_model(F.col(unit_model)))
        else:
            out.append(F.col(c))
    return df.select(*out)


def rebuild_unit_model(um: Column, leaf_exprs: Mapping[str, Mapping[str, object]]) -> Column:
    """Rebuild the union as a new five-branch struct, replacing chosen leaves.

    ``leaf_exprs`` maps branch -> leaf -> function(Column) -> Column. A null
    branch stays null, untouched branches pass through as they are, and a null
    union becomes a struct of five null branches.
    """
    branches = []
    for name, _, _ in BRANCHES:
        b = um[name]
        for leaf, fn in leaf_exprs.get(name, {}).items():
            b = b.withField(leaf, fn(um[name][leaf]))
        branches.append(b.alias(name))
    return F.struct(*branches)


def single_branch(sensor_type: Column, leaves: Mapping[str, Mapping[str, Column]]) -> Column:
    """A union holding only the branch that ``sensor_type`` names, built from
    per-branch leaf expressions; null when the type names no branch."""
    branches = []
    for name, tag, lv in BRANCHES:
        fields = [leaves[name][leaf].alias(leaf) for leaf, _, _ in lv]
        branches.append(F.when(sensor_type == F.lit(tag), F.struct(*fields)).alias(name))
    known = sensor_type.isin(*[tag for _, tag, _ in BRANCHES])
    return F.when(known, F.struct(*branches))


FLAT_COLUMNS = FLAT_UNIT_MODEL_COLUMNS
__all__ = ["branch_list", "branch_count", "flat_unit_model", "flatten_readings",
           "rebuild_unit_model", "single_branch", "FLAT_COLUMNS", "READING_COLUMNS"]
