"""Campaign listing from the delivery log: newest versions, night and tag.

All of this works on file metadata only (path, modification_time, length);
the Parquet scan prunes ``content``. Versions are collapsed with two
partial-plus-final aggregations, so even a path delivered millions of times
is pre-aggregated on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow import DEFAULT_ROOT

# root/NIGHT/NAME below the campaign root: eight-digit night, name without '/'.
CAMPAIGN_PATH = r"^([0-9]{8})/([^/]+)$"


COPY_TYPE = "struct<delivery_file:string,delivery_row:bigint>"


def _copy_id(raw: DataFrame):
    """One delivery record among identical copies, when the rows carry an identity."""
    if "delivery_row" in raw.columns and "delivery_file" in raw.columns:
        return F.min(F.struct("delivery_file", "delivery_row"))
    return F.lit(None).cast(COPY_TYPE)


def file_versions(raw: DataFrame) -> DataFrame:
    """One row per (path, modification_time): copy count, length and one chosen copy."""
    return (raw.groupBy("path", "modification_time")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.max("length").alias("length"),
                 _copy_id(raw).alias("copy")))


def latest_frame_versions(raw: DataFrame) -> DataFrame:
    """One row per stored path: newest version, its length, delivery counts.

    Also carries ``n_copies`` (identical delivery records of the newest
    version), ``copy`` (the one record to read) and ``first_time`` (the
    oldest version), which later stages use.
    """
    newest = F.struct("modification_time", "length", "n_copies", "copy")
    return (file_versions(raw)
            .groupBy("path")
            .agg(F.max_by(newest, "modification_time").alias("v"),
                 F.sum("n_copies").alias("n_deliveries"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.min("modification_time").alias("first_time"))
            .select("path",
                    F.col("v.modification_time").alias("modification_time"),
                    F.col("v.length").alias("length"),
                    "n_deliveries", "n_versions",
                    F.col("v.n_copies").alias("n_copies"),
                    F.col("v.copy").alias("copy"),
                    "first_time"))


def classify_paths(latest: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add night, tag and the reason a path is not a campaign image (null if it is)."""
    prefix = root.rstrip("/") + "/"
    under = F.col("path").startswith(prefix)
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    placed = under & rest.rlike(CAMPAIGN_PATH)
    night = F.regexp_extract(rest, CAMPAIGN_PATH, 1)
    tag = F.regexp_extract(rest, CAMPAIGN_PATH, 2)
    reason = (F.when(~placed, "wrong_place")
              .when(~tag.endswith(".fits"), "not_fits")
              .when(tag.startswith("_"), "hidden")
              .when(F.col("length") <= 0, "empty"))
    return latest.select(
        "*",
        F.when(placed, night).alias("night"),
        F.when(placed, tag).alias("tag"),
        reason.alias("reason"))


def campaign_images(raw: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Campaign images with the bookkeeping columns later stages need."""
    return (classify_paths(latest_frame_versions(raw), root)
            .where(F.col("reason").isNull())
            .drop("reason"))


def list_campaign(raw: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Image files one directory below the root, newest version per path."""
    return campaign_images(raw, root).select("night", "tag", "path", "modification_time", "length")


def ignored_paths(raw: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Stored paths the listing leaves out, with the first reason that applies."""
    return (classify_paths(latest_frame_versions(raw), root)
            .where(F.col("reason").isNotNull())
            .select("path", "reason"))


def tags_in_several_nights(images: DataFrame) -> DataFrame:
    """File names delivered under two or more nights; they share one logbook line."""
    return (images.groupBy("tag")
            .agg(F.count_distinct("night").alias("n_nights"),
                 F.array_sort(F.collect_set("night")).alias("nights"))
            .where(F.col("n_nights") >= 2))


# DuckDB statements over the raw_frames table that state what the listing
# returns for the default root; the tests compare the Spark jobs with them.
_ROOT_SQL = DEFAULT_ROOT + "/"

LATEST_FRAME_VERSIONS_SQL = """
SELECT path,
       max(modification_time) AS modification_time,
       arg_max(length, modification_time) AS length,
       count(*) AS n_deliveries,
       count(DISTINCT modification_time) AS n_versions
FROM raw_frames
GROUP BY path
"""

_CLASSIFIED_SQL = f"""
WITH v AS (
  SELECT path, max(modification_time) AS modification_time,
         arg_max(length, modification_time) AS length
  FROM raw_frames GROUP BY path
), r AS (
  SELECT *, CASE WHEN starts_with(path, '{_ROOT_SQL}')
                 THEN substr(path, {len(_ROOT_SQL) + 1}) END AS rest
  FROM v
), p AS (
  SELECT *, coalesce(regexp_full_match(rest, '[0-9]{{8}}/[^/]+'), false) AS placed,
         regexp_extract(rest, '^([0-9]{{8}})/([^/]+)$', 1) AS night0,
         regexp_extract(rest, '^([0-9]{{8}})/([^/]+)$', 2) AS tag0
  FROM r
)
SELECT path, modification_time, length,
       CASE WHEN placed THEN night0 END AS night,
       CASE WHEN placed THEN tag0 END AS tag,
       CASE WHEN NOT placed THEN 'wrong_place'
            WHEN NOT suffix(tag0, '.fits') THEN 'not_fits'
            WHEN starts_with(tag0, '_') THEN 'hidden'
            WHEN length <= 0 THEN 'empty' END AS reason
FROM p
"""

LIST_CAMPAIGN_SQL = f"""
SELECT night, tag, path, modification_time, length
FROM ({_CLASSIFIED_SQL}) c
WHERE reason IS NULL
"""

IGNORED_PATHS_SQL = f"""
SELECT path, reason
FROM ({_CLASSIFIED_SQL}) c
WHERE reason IS NOT NULL
"""

TAGS_IN_SEVERAL_NIGHTS_SQL = f"""
SELECT tag, count(DISTINCT night) AS n_nights, list_sort(list(DISTINCT night)) AS nights
FROM ({LIST_CAMPAIGN_SQL}) l
GROUP BY tag
HAVING count(DISTINCT night) >= 2
"""
