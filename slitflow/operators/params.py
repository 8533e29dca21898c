"""Matching campaign images with logbook lines by tag.

Both sides are metadata that grow with the number of images, so these are
plain equi-joins: Spark shuffles the narrow rows, or AQE turns the join into
a broadcast when the measured logbook side is small. Image bytes are never
involved here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.operators.listing import LIST_CAMPAIGN_SQL
from slitflow.operators.logbook import READ_LOGBOOK_SQL


USABLE_SQL = ("coalesce(logged, false) AND NOT coalesce(log_skip, false) AND log_target IS NOT NULL "
              "AND log_xpos IS NOT NULL AND log_ypos IS NOT NULL")


def with_params(images: DataFrame, logbook: DataFrame) -> DataFrame:
    """Add the logbook line of each image (by exact tag) and its usable flag.

    Adds ``logged``, ``usable``, and target/xpos/ypos (null unless usable).
    Other logbook columns come along under a ``log_`` prefix.
    """
    log = logbook.select(
        "tag",
        F.lit(True).alias("logged"),
        *[F.col(c).alias(f"log_{c}") for c in logbook.columns if c != "tag"])
    joined = images.join(log, "tag", "left")
    keep = [c for c in joined.columns if c != "logged"]
    return joined.select(
        *keep,
        F.expr("coalesce(logged, false)").alias("logged"),
        F.expr(USABLE_SQL).alias("usable"),
        F.expr(f"CASE WHEN {USABLE_SQL} THEN log_target END").alias("target"),
        F.expr(f"CASE WHEN {USABLE_SQL} THEN log_xpos END").alias("xpos"),
        F.expr(f"CASE WHEN {USABLE_SQL} THEN log_ypos END").alias("ypos"))


def image_params(images: DataFrame, logbook: DataFrame) -> DataFrame:
    """Target and position of each campaign image, or nulls when it must be skipped."""
    return with_params(images, logbook).select("night", "tag", "target", "xpos", "ypos", "usable")


def unlogged_frames(images: DataFrame, logbook: DataFrame) -> DataFrame:
    """Campaign images whose tag has no logbook line."""
    return (images.join(logbook.select("tag"), "tag", "left_anti")
            .select("night", "tag", "path"))


def orphan_logbook_lines(images: DataFrame, logbook: DataFrame) -> DataFrame:
    """Logbook entries that describe no delivered campaign image."""
    return (logbook.join(images.select("tag"), "tag", "left_anti")
            .select("tag", "target", "date_obs"))


def campaign_manifest_by_night(params: DataFrame) -> DataFrame:
    """Per night: files, bytes, and how many are logged and usable."""
    return (params.groupBy("night")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("length").cast("long").alias("total_bytes"),
                 F.count_if(F.col("logged")).alias("n_logged"),
                 F.count_if(F.col("usable")).alias("n_usable")))


# DuckDB statements over raw_frames and logbook that state what the lookups
# return for the default root; the tests compare the Spark jobs with them.
_LOGBOOK = f"({READ_LOGBOOK_SQL})"
_IMAGES = f"({LIST_CAMPAIGN_SQL})"

_PARAMS_SQL = f"""
SELECT i.night, i.tag, i.length, l.tag IS NOT NULL AS logged,
       (l.tag IS NOT NULL AND NOT l.skip AND l.target IS NOT NULL
        AND l.xpos IS NOT NULL AND l.ypos IS NOT NULL) AS usable,
       l.target AS l_target, l.xpos AS l_xpos, l.ypos AS l_ypos
FROM {_IMAGES} i LEFT JOIN {_LOGBOOK} l ON i.tag = l.tag
"""

IMAGE_PARAMS_SQL = f"""
SELECT night, tag,
       CASE WHEN usable THEN l_target END AS target,
       CASE WHEN usable THEN l_xpos END AS xpos,
       CASE WHEN usable THEN l_ypos END AS ypos,
       usable
FROM ({_PARAMS_SQL}) p
"""

UNLOGGED_FRAMES_SQL = f"""
SELECT i.night, i.tag, i.path
FROM {_IMAGES} i
WHERE NOT EXISTS (SELECT 1 FROM {_LOGBOOK} l WHERE l.tag = i.tag)
"""

ORPHAN_LOGBOOK_LINES_SQL = f"""
SELECT l.tag, l.target, l.date_obs
FROM {_LOGBOOK} l
WHERE NOT EXISTS (SELECT 1 FROM {_IMAGES} i WHERE i.tag = l.tag)
"""

CAMPAIGN_MANIFEST_BY_NIGHT_SQL = f"""
SELECT night, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE logged) AS n_logged,
       count(*) FILTER (WHERE usable) AS n_usable
FROM ({_PARAMS_SQL}) p
GROUP BY night
"""
