"""Column-level anonymization functions.

Every function maps Columns to a Column with built-in Spark expressions, so
the work stays inside whole-stage code generation and Catalyst can prune what
a query does not read. Nulls propagate unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
MASK_TOKEN = "xxxx"
REDACTED = "REDACTED"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pseudonymize(c) -> Column:
    """Unsalted SHA-256 of the UTF-8 text as 64 lowercase hex digits; null stays null."""
    return F.sha2(_col(c), 256)


def salted_pseudonymize(c, salt: str) -> Column:
    """SHA-256 of ``salt + ':' + value``, so sequential ids cannot be enumerated
    without the salt; null stays null."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), _col(c)), 256)


def redact(token: str = REDACTED) -> Column:
    """A fixed token on every row, whether or not the input was null."""
    return F.lit(token)


def nullify(dtype: str = "string") -> Column:
    """Remove a value entirely, keeping the column's type."""
    return F.lit(None).cast(dtype)


def mask_first_token(c, token: str = MASK_TOKEN) -> Column:
    """Replace the characters before the first ASCII space (all of them when
    there is none) by ``token``. Only U+0020 splits; tabs and newlines are
    ordinary characters. ``''`` becomes the token; null stays null."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos == 0, F.lit(token)).otherwise(
        F.concat(F.lit(token), c.substr(pos, F.length(c) - pos + 1)))


def after_first_separator(c, separator: str = ", ", fallback: str = MASK_TOKEN) -> Column:
    """Text after the first ``separator`` (the city level of an address), or
    ``fallback`` when the separator does not occur; null stays null."""
    c = _col(c)
    pos = F.instr(c, separator)
    return F.when(pos == 0, F.lit(fallback)).otherwise(
        c.substr(pos + len(separator), F.length(c)))


def after_last_separator(c, separator: str = ", ", fallback: str = "*") -> Column:
    """Text after the last ``separator`` (the region of an address), or
    ``fallback`` when it does not occur; null gives the fallback too."""
    c = _col(c)
    return F.when(F.instr(c, separator) > 0, F.substring_index(c, separator, -1)).otherwise(F.lit(fallback))


def keep_last_chars(c, n: int = 4, fill: str = "*") -> Column:
    """Replace every code point but the last ``n`` by ``fill``; texts of ``n``
    or fewer code points are unchanged; null stays null."""
    c = _col(c)
    return F.concat(F.repeat(F.lit(fill), F.greatest(F.length(c) - n, F.lit(0))), F.right(c, F.lit(n)))


def last_chars(c, n: int = 4) -> Column:
    """The last ``n`` code points, or the whole text when it is shorter."""
    return F.right(_col(c), F.lit(n))


def strip_house_number(c, fallback: str = MASK_TOKEN) -> Column:
    """Drop a leading run of ASCII digits and the single space after it;
    ``fallback`` when the text does not start that way; null stays null."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+ "), F.regexp_replace(c, "^[0-9]+ ", "")).otherwise(F.lit(fallback))


def coarsen(c, width_ms: int = HOUR_MS) -> Column:
    """Truncate epoch milliseconds toward zero to a multiple of ``width_ms``
    (-1 gives 0). Pure integer arithmetic: no session time zone is involved."""
    c = _col(c)
    return c - c % F.lit(width_ms).cast("bigint")


def coarsen_nearest(c, width_ms: int = HOUR_MS) -> Column:
    """Round epoch milliseconds to the nearest multiple of ``width_ms``, halves up."""
    t = _col(c) + F.lit(width_ms // 2).cast("bigint")
    return t - F.pmod(t, F.lit(width_ms).cast("bigint"))


def uniform_noise(c, amplitude: float = 0.5) -> Column:
    """Add noise drawn uniformly from [-amplitude, amplitude), independently per
    value and per call. Never clamped or rounded; null and NaN stay."""
    c = _col(c)
    if amplitude == 0.5:
        return c + (F.rand() - F.lit(0.5))
    return c + (F.rand() * F.lit(2.0) - F.lit(1.0)) * F.lit(float(amplitude))


def keyed_uniform(secret: str, path: str, *key_cols) -> Column:
    """A reproducible draw u in [0, 1) from ``secret:key...:path``: the first 13
    hex digits (52 bits) of its SHA-256, over 2^52. The same inputs give the
    same draw on any partitioning and any rerun."""
    parts = [F.lit(secret)]
    for k in key_cols:
        parts += [F.lit(":"), F.coalesce(_col(k).cast("string"), F.lit(""))]
    parts += [F.lit(":"), F.lit(path)]
    digest = F.sha2(F.concat(*parts), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(4503599627370496.0)


def keyed_noise(c, secret: str, path: str, *key_cols, amplitude: float = 0.5) -> Column:
    """Like :func:`uniform_noise`, but the draw comes from :func:`keyed_uniform`."""
    u = keyed_uniform(secret, path, *key_cols)
    if amplitude == 0.5:
        return _col(c) + (u - F.lit(0.5))
    return _col(c) + (u * F.lit(2.0) - F.lit(1.0)) * F.lit(float(amplitude))
