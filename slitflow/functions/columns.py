"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logbook cell texts that mean "no value" (compared case-insensitively).
NULL_TOKENS = ["", "-", "?", "nan"]


def _name(col: str) -> str:
    return "`" + col.replace("`", "``") + "`"


# The helpers below are written as SQL text: one expression parse instead of
# dozens of client round trips per column keeps plan construction cheap.

def trimmed_sql(col: str) -> str:
    return rf"regexp_replace({_name(col)}, '^\\s+|\\s+$', '')"


def trimmed(col: str) -> Column:
    """Text without surrounding white space."""
    return F.expr(trimmed_sql(col))


def clean_cell(col: str) -> Column:
    """Trimmed text, or null for a missing-value token."""
    t = trimmed_sql(col)
    tokens = ", ".join(f"'{v}'" for v in NULL_TOKENS)
    return F.expr(f"CASE WHEN lower({t}) IN ({tokens}) THEN NULL ELSE {t} END")


def name_key(col: str) -> Column:
    """Catalog lookup key: upper case with all white space removed."""
    return F.expr(rf"upper(regexp_replace({_name(col)}, '\\s+', ''))")


# Digits with an optional sign, point and exponent; a bare cast also reads '12d'.
NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number_sql(col: str) -> str:
    c = _name(col)
    return f"CASE WHEN trim({c}) RLIKE '{NUMBER}' THEN try_cast({c} AS DOUBLE) END"


def as_double(col: str) -> Column:
    """The number a text cell holds, else null."""
    return F.expr(_number_sql(col))


def as_integral(col: str) -> Column:
    """The integer a text cell holds ('34', '34.0', '-2'), else null."""
    d = f"({_number_sql(col)})"
    return F.expr(f"CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND {d} = floor({d}) "
                  f"AND abs({d}) < 2147483648 THEN CAST({d} AS INT) END")


ISO_TIMESTAMP = "^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}([.][0-9]+)?)$"


def as_utc_timestamp(col: str, separators: str = "[T ]") -> Column:
    """Read 'YYYY-MM-DD[T ]HH:MM:SS[.fff]' as a UTC instant, else null.

    Built from the parts with an explicit UTC zone, so the session time zone
    does not change the result.
    """
    c = _name(col)
    pattern = ISO_TIMESTAMP.replace("[T ]", separators)
    parts = [f"regexp_extract({c}, '{pattern}', {i})" for i in range(1, 7)]
    args = ", ".join([f"CAST({p} AS INT)" for p in parts[:5]] + [f"CAST({parts[5]} AS DECIMAL(16,6))"])
    return F.expr(f"CASE WHEN {c} RLIKE '{pattern}' THEN try_make_timestamp({args}, 'UTC') END")


def plain_path(col: str = "path") -> Column:
    """A local path without its 'file:' scheme, so listings from different
    sources key the same file the same way. Other schemes are kept."""
    return F.expr(f"regexp_replace({_name(col)}, '^file:', '')")
