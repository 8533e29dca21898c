"""Parsing and checking the observers' logbook.

The logbook arrives as text. Cells are trimmed and missing-value tokens
become null; identical lines collapse; each tag must then have one line.
The work is a distinct plus a group-by on tag, both with map-side
pre-aggregation, so a tag repeated on many lines never gathers in one task
before the final merge of its (deduplicated) lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.functions.columns import as_double, as_integral, as_utc_timestamp, clean_cell
from slitflow.schemas import LOGBOOK_COLUMNS

INTEGRAL_COLUMNS = ["xpos", "ypos"]
NUMBER_COLUMNS = ["exptime", "airmass", "seeing"]
TEXT_COLUMNS = ["target", "filter", "disperser", "comment"]


def clean_logbook(text: DataFrame) -> DataFrame:
    """Every cell trimmed, null tokens nulled; identical lines kept once."""
    return (text.select(*[clean_cell(c).alias(c) for c in LOGBOOK_COLUMNS])
            .where(F.col("tag").isNotNull())
            .distinct())


def _typed(df: DataFrame) -> list:
    return [
        F.col("tag"),
        as_utc_timestamp("date_obs").alias("date_obs"),
        F.col("target"),
        as_integral("xpos").alias("xpos"),
        as_integral("ypos").alias("ypos"),
        as_double("exptime").alias("exptime"),
        as_double("airmass").alias("airmass"),
        F.col("filter"),
        F.col("disperser"),
        as_double("seeing").alias("seeing"),
        F.coalesce(F.col("skip") == F.lit("1"), F.lit(False)).alias("skip"),
        F.col("comment"),
    ]


def read_logbook(text: DataFrame) -> DataFrame:
    """Typed logbook, one row per tag; the job fails if a tag has two different lines."""
    return read_logbook_with_text(text).select(*LOGBOOK_COLUMNS)


def read_logbook_with_text(text: DataFrame) -> DataFrame:
    """read_logbook plus the cleaned cell text of every column as ``text_<column>``."""
    lines = clean_logbook(text)
    one = (lines.groupBy("tag")
           .agg(F.count(F.lit(1)).alias("n_lines"),
                *[F.first(c).alias(c) for c in LOGBOOK_COLUMNS if c != "tag"]))
    # The check is a filter, so it runs whichever columns the caller reads.
    conflict = F.raise_error(F.concat(F.lit("conflicting logbook lines for tag "), F.col("tag"))).cast("boolean")
    return one.where(F.when(F.col("n_lines") > 1, conflict).otherwise(F.lit(True))).select(
        *_typed(one), *[F.col(c).alias(f"text_{c}") for c in LOGBOOK_COLUMNS if c != "tag"])


def logbook_quarantine(text: DataFrame) -> DataFrame:
    """Cells that are present but unreadable as their column's type."""
    lines = clean_logbook(text)
    checks = (
        [(c, as_integral(c)) for c in INTEGRAL_COLUMNS]
        + [(c, as_double(c)) for c in NUMBER_COLUMNS]
        + [("date_obs", as_utc_timestamp("date_obs"))]
    )
    bad = F.array(*[
        F.when(F.col(c).isNotNull() & parsed.isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, parsed in checks
    ])
    return (lines.select("tag", F.explode(F.filter(bad, lambda s: s.isNotNull())).alias("q"))
            .select("tag", "q.column_name", "q.raw_value")
            .distinct())


def repeated_logbook_lines(text: DataFrame) -> DataFrame:
    """Tags written on several raw lines, and whether those lines disagree."""
    cleaned = text.select(*[clean_cell(c).alias(c) for c in LOGBOOK_COLUMNS])
    raw_counts = cleaned.groupBy("tag").agg(F.count(F.lit(1)).alias("n_lines"))
    distinct_counts = cleaned.distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (raw_counts.where(F.col("n_lines") >= 2)
            .join(distinct_counts, "tag", "left")
            .where(F.col("tag").isNotNull())
            .select("tag", "n_lines", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting")))


# DuckDB statements over the logbook table that state what the parsers
# return; the tests compare the Spark jobs with them.
def _clean_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN lower({t}) IN ('', '-', '?', 'nan') THEN NULL ELSE {t} END"


def _integral_sql(c: str) -> str:
    d = f"TRY_CAST({c} AS DOUBLE)"
    return (f"CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND {d} = floor({d}) "
            f"AND abs({d}) < 2147483648 THEN CAST({d} AS INTEGER) END")


_TS_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def _timestamp_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_TS_PATTERN}') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') || '+00' AS TIMESTAMPTZ) END")


_CLEAN_LINES_SQL = ("SELECT DISTINCT " + ", ".join(f"{_clean_sql(c)} AS {c}" for c in LOGBOOK_COLUMNS)
                    + " FROM logbook")

READ_LOGBOOK_SQL = f"""
SELECT tag, {_timestamp_sql('date_obs')} AS date_obs, target,
       {_integral_sql('xpos')} AS xpos, {_integral_sql('ypos')} AS ypos,
       TRY_CAST(exptime AS DOUBLE) AS exptime, TRY_CAST(airmass AS DOUBLE) AS airmass,
       filter, disperser, TRY_CAST(seeing AS DOUBLE) AS seeing,
       coalesce(skip = '1', false) AS skip, comment
FROM ({_CLEAN_LINES_SQL}) c
WHERE tag IS NOT NULL
"""

LOGBOOK_QUARANTINE_SQL = f"""
WITH c AS ({_CLEAN_LINES_SQL}),
cells AS (
  SELECT tag, 'xpos' AS column_name, xpos AS raw_value, {_integral_sql('xpos')} IS NULL AS bad FROM c
  UNION ALL SELECT tag, 'ypos', ypos, {_integral_sql('ypos')} IS NULL FROM c
  UNION ALL SELECT tag, 'exptime', exptime, TRY_CAST(exptime AS DOUBLE) IS NULL FROM c
  UNION ALL SELECT tag, 'airmass', airmass, TRY_CAST(airmass AS DOUBLE) IS NULL FROM c
  UNION ALL SELECT tag, 'seeing', seeing, TRY_CAST(seeing AS DOUBLE) IS NULL FROM c
  UNION ALL SELECT tag, 'date_obs', date_obs, {_timestamp_sql('date_obs')} IS NULL FROM c
)
SELECT DISTINCT tag, column_name, raw_value
FROM cells
WHERE tag IS NOT NULL AND raw_value IS NOT NULL AND bad
"""

REPEATED_LOGBOOK_LINES_SQL = f"""
WITH raw AS (
  SELECT {", ".join(f"{_clean_sql(c)} AS {c}" for c in LOGBOOK_COLUMNS)} FROM logbook
), n AS (
  SELECT tag, count(*) AS n_lines FROM raw WHERE tag IS NOT NULL GROUP BY tag HAVING count(*) >= 2
), d AS (
  SELECT tag, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM raw) x GROUP BY tag
)
SELECT n.tag, n.n_lines, d.n_distinct, d.n_distinct > 1 AS conflicting
FROM n JOIN d USING (tag)
"""
