"""Normalization of the reading feed: text cells (CSV lines, JSON members) to
typed readings, with a reason for every line that cannot become one.

Every rule is a built-in expression evaluated row by row in one projection:
no shuffle, no Python. JSON is parsed with Spark's VARIANT functions, which
tell an absent member from a JSON null and report each leaf's JSON type, so
mistyped leaves are caught without a UDF.

Rules, in the order rejects report them:

* ``cell_count``: a cell is missing (short line) or extra cells follow.
* ``number``: a time cell is not blank or an integer, or a battery cell is
  not blank or a decimal number.
* ``sensor_type``: the type is not one of the five known tags.
* ``unit_model``: the measurement is not one JSON object, the branch the type
  names is not an object, or a leaf is JSON null or of the wrong JSON type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemask.functions.unit_model import single_branch
from telemask.schema import BRANCHES, CELL_DEFAULTS, READING_COLUMNS

CELL_COLUMNS = READING_COLUMNS
LONG_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# JSON value types a leaf accepts, as VARIANT type names (decimals also match
# by prefix): doubles take any number, timestamps an integer.
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_LEAF_TYPES = {"double": _INTEGRAL + ("FLOAT", "DOUBLE"), "bigint": _INTEGRAL,
               "boolean": ("BOOLEAN",), "string": ("STRING",)}


def _has_json_type(t: Column, simple: str) -> Column:
    ok = t.isin(*_LEAF_TYPES[simple])
    if simple == "double":
        ok = ok | t.startswith("DECIMAL")
    return ok


def unquote(c: Column) -> Column:
    """Drop every '"' at both ends; white space is kept."""
    return F.btrim(c, F.lit('"'))


def trim_space(c: Column) -> Column:
    """Drop leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_time_cell(c: Column) -> tuple[Column, Column]:
    """(value, ok) of an epoch-ms cell: blank is 0, an optional sign and ASCII
    digits is that long, anything else (or an overflow) is a fault."""
    t = trim_space(c)
    value = F.when(t == "", F.lit(0).cast("bigint")).when(t.rlike(LONG_PATTERN), t.try_cast("bigint"))
    return value, value.isNotNull()


def parse_battery_cell(c: Column) -> tuple[Column, Column]:
    """(value, ok) of a battery cell after unquoting: blank is null, a decimal
    number is that double, anything else is a fault."""
    t = trim_space(unquote(c))
    parsed = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    value = F.when(t == "", F.lit(None).cast("double")).otherwise(parsed)
    return value, (t == "") | parsed.isNotNull()


def blank_to_null(c: Column) -> Column:
    """Unquote an optional text cell; '' becomes null."""
    return F.nullif(unquote(c), F.lit(""))


def scalar_fields(cells: dict[str, Column]) -> dict[str, Column]:
    """Typed scalar fields of a line plus ``numbers_ok``; a faulty field is null."""
    out: dict[str, Column] = {}
    ok = F.lit(True)
    for name in ("lastUpdated", "createdAt", "updatedAt"):
        v, good = parse_time_cell(cells[name])
        out[name] = v
        ok = ok & good
    v, good = parse_battery_cell(cells["batteryLevel"])
    out["batteryLevel"] = v
    out["numbers_ok"] = ok & good
    for name in ("manufacturer", "firmwareVersion"):
        out[name] = blank_to_null(cells[name])
    return out


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_json_type(v).startswith("OBJECT"), F.lit(False))


def judge(df: DataFrame, cells: dict[str, Column], measurement: Column, complete: Column,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge feed records and build their readings.

    ``cells`` maps the reading columns to text (the unitModel cell is not
    used; ``measurement`` is its parsed VARIANT) and ``complete`` says whether
    the record had exactly the expected cells. Output: ``keep``, the 15 reading
    columns, ``numbers_ok``, ``unit_model_ok`` and ``reason`` (null when the
    record is accepted).

    The work is staged in three projections so the measurement is parsed once
    and only the member the sensor type names is examined.
    """
    # Of repeated members of a JSON object, the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    scalars = scalar_fields(cells)
    text = {c: unquote(cells[c]) for c in ("id", "serialNumber", "sensorType", "model", "userId",
                                          "location", "status", "connectivity")}
    st = F.col("sensorType")
    member = F.lit(None).cast("variant")
    for name, tag, _ in BRANCHES:
        member = F.when(st == tag, F.variant_get(F.col("__m"), f"$.{name}", "variant")).otherwise(member)
    parsed = df.select(
        *keep, *[v.alias(k) for k, v in text.items()], *[v.alias(k) for k, v in scalars.items()],
        complete.alias("__complete"), measurement.alias("__m"))
    picked = parsed.select("*", member.alias("__member"), _is_object(F.col("__m")).alias("__m_obj"))
    m = F.col("__member")
    leaves: dict[str, dict[str, Column]] = {}
    branch_ok = F.lit(False)
    for name, tag, lv in BRANCHES:
        ok = m.isNull() | _is_object(m)
        leaf_cols: dict[str, Column] = {}
        for leaf, dtype, default in lv:
            simple = dtype.simpleString()
            x = F.variant_get(m, f"$.{leaf}", "variant")
            ok = ok & (x.isNull() | F.coalesce(_has_json_type(_json_type(x), simple), F.lit(False)))
            leaf_cols[leaf] = F.coalesce(F.try_variant_get(m, f"$.{leaf}", simple), F.lit(default).cast(simple))
        leaves[name] = leaf_cols
        branch_ok = F.when(st == tag, ok).otherwise(branch_ok)
    um_ok = F.col("__m_obj") & branch_ok
    checked = picked.select("*", um_ok.alias("unit_model_ok"))
    um_ok = F.col("unit_model_ok")
    known_type = st.isin(*[tag for _, tag, _ in BRANCHES])
    reason = (F.when(~F.col("__complete"), F.lit("cell_count"))
              .when(~F.col("numbers_ok"), F.lit("number"))
              .when(~known_type, F.lit("sensor_type"))
              .when(~um_ok, F.lit("unit_model")))
    um = F.when(um_ok, single_branch(st, leaves))
    out = [F.col(c) for c in keep]
    for c in READING_COLUMNS:
        out.append(um.alias(c) if c == "unitModel" else F.col(c))
    judged = checked.select(*out, "numbers_ok", "unit_model_ok", reason.alias("reason"))
    # Record accepted and rejected counts as a run metric. The metric node also
    # keeps later filters on ``reason`` above the computed columns, so Catalyst
    # does not inline the JSON parsing into those filters a second time.
    return judged.observe(f"feed_outcomes_{uuid.uuid4().hex[:12]}",
                          F.count(F.lit(1)).alias("records"),
                          F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def measurement_from_text(c: Column) -> Column:
    """Parse a measurement cell: trimmed of white space, then of '"' at both
    ends, then read as JSON (null when it is not valid JSON)."""
    return F.try_parse_json(unquote(trim_space(c)))


def normalize_feed_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Judge every feed line (the 15 cells as text, ``extra_cells``) and build
    its reading. Output: ``keep`` columns, the reading, ``numbers_ok``,
    ``unit_model_ok`` and ``reason`` (null for accepted lines)."""
    complete = F.lit(True)
    for c in CELL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    if "extra_cells" in lines.columns:
        complete = complete & F.col("extra_cells").isNull()
    cells = {c: F.col(c) for c in CELL_COLUMNS}
    return judge(lines, cells, measurement_from_text(F.col("unitModel")), complete, keep)


def accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNull())


def rejected(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull())


def with_default_columns(lines: DataFrame) -> DataFrame:
    """Add absent state and time columns with their defaults.

    Absent identity or measurement columns are added as null, so every line of
    such a file is rejected as ``cell_count``."""
    out = lines
    for c in CELL_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(CELL_DEFAULTS.get(c)).cast("string"))
    return out
