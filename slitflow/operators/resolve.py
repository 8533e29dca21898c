"""Resolving observers' target names against the catalog snapshot.

The catalog is a fixed snapshot (tens to thousands of objects), so its name
index is broadcast after counting its names (one scan of the catalog, no
shuffle); the image side is never shuffled for this join. A catalog too
large for that falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.functions.columns import name_key, trimmed
from slitflow.operators.params import IMAGE_PARAMS_SQL

# Largest name index (catalog names plus aliases) that is broadcast.
MAX_BROADCAST_NAMES = 2_000_000


def name_index(targets: DataFrame) -> DataFrame:
    """key -> (catalog_target, ra_deg, dec_deg); the smallest name wins a shared key."""
    names = targets.select(
        "target", "ra_deg", "dec_deg",
        F.explode(F.array_union(F.array("target"), F.col("aliases"))).alias("name"))
    return (names.groupBy(name_key("name").alias("name_key"))
            .agg(F.min(F.struct(F.col("target").alias("catalog_target"), "ra_deg", "dec_deg")).alias("m"))
            .select("name_key", "m.catalog_target", "m.ra_deg", "m.dec_deg"))


def resolve_targets(usable: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach catalog data to usable images; ``resolved`` is false when no name matched."""
    n_names = targets.agg(F.sum(1 + F.size("aliases"))).first()[0] or 0
    index = name_index(targets)
    if n_names <= MAX_BROADCAST_NAMES:
        index = F.broadcast(index)
    return (usable.withColumn("name_key", name_key("target"))
            .join(index, "name_key", "left")
            .withColumn("resolved", F.col("catalog_target").isNotNull()))


def unresolved_target_names(resolved: DataFrame) -> DataFrame:
    """Names the catalog does not know, with the images they affect and their spellings."""
    return (resolved.where(~F.col("resolved"))
            .groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("n_images"),
                 F.array_sort(F.collect_set(trimmed("target"))).alias("spellings")))


def target_catalog_coverage(targets: DataFrame, resolved: DataFrame) -> DataFrame:
    """Nights, good images and their airmass range for every object of the catalog.

    ``resolved`` has the outcome of each image whose target the catalog knows.
    """
    good = F.col("status") == "ok"
    seen = (resolved.groupBy(F.col("catalog_target").alias("target"))
            .agg(F.count_distinct("night").alias("n_nights"), F.count_if(good).alias("n_good"),
                 F.min(F.when(good, F.col("log_airmass"))).alias("min_airmass"),
                 F.max(F.when(good, F.col("log_airmass"))).alias("max_airmass")))
    return targets.select("target").join(seen, "target", "left").fillna(0, ["n_nights", "n_good"])


# DuckDB statements over raw_frames, logbook and targets that state what the
# resolution returns for the default root; the tests compare with them.
_NAME_INDEX_SQL = """
SELECT upper(regexp_replace(name, '\\s+', '', 'g')) AS name_key,
       min(target) AS catalog_target
FROM (SELECT target, unnest(list_prepend(target, aliases)) AS name FROM targets) n
GROUP BY 1
"""

_RESOLVED_SQL = f"""
SELECT p.night, p.tag, p.target, x.catalog_target, t.ra_deg, t.dec_deg,
       x.catalog_target IS NOT NULL AS resolved,
       upper(regexp_replace(p.target, '\\s+', '', 'g')) AS name_key
FROM ({IMAGE_PARAMS_SQL}) p
LEFT JOIN ({_NAME_INDEX_SQL}) x ON upper(regexp_replace(p.target, '\\s+', '', 'g')) = x.name_key
LEFT JOIN targets t ON t.target = x.catalog_target
WHERE p.usable
"""

RESOLVE_TARGETS_SQL = f"""
SELECT night, tag, target, catalog_target, ra_deg, dec_deg, resolved FROM ({_RESOLVED_SQL}) r
"""

UNRESOLVED_TARGET_NAMES_SQL = f"""
SELECT name_key, count(*) AS n_images,
       list_sort(list(DISTINCT regexp_replace(target, '^\\s+|\\s+$', '', 'g'))) AS spellings
FROM ({_RESOLVED_SQL}) r
WHERE NOT resolved
GROUP BY name_key
"""
