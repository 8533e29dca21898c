"""Header metadata: keyword cards, the observing log they imply, and checks
of the logbook against the images' own headers.

The cards come out of the Arrow decoding pass as a small array per image;
everything here is native array and aggregate expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slitflow.functions.columns import as_double, as_utc_timestamp, name_key
from slitflow.functions.quantiles import exact_median
from slitflow.operators.frames import decode_files
from slitflow.session import materialize

# Header keywords read into the observing log.
OBSERVATION_KEYWORDS = {
    "object": "OBJECT",
    "date_obs": "DATE-OBS",
    "exptime": "EXPTIME",
    "airmass": "AIRMASS",
    "filter": "FILTER1",
    "disperser": "FILTER2",
}


def frame_headers(decoded: DataFrame) -> DataFrame:
    """One row per value card of each readable header."""
    return (decoded.where(F.col("header_ok"))
            .select("night", "tag", F.explode("cards").alias("c"))
            .select("night", "tag", F.col("c.card_no").alias("card_no"),
                    F.col("c.keyword").alias("keyword"), F.col("c.value").alias("value")))


def first_card(cards: str, keyword: str) -> Column:
    """Value text of the first card with ``keyword``, or null."""
    return F.try_element_at(F.filter(F.col(cards), lambda c: c["keyword"] == F.lit(keyword)),
                            F.lit(1))["value"]


def observation_text(decoded: DataFrame, keys: tuple[str, ...] = ("night", "tag")) -> DataFrame:
    """Per readable header: the raw value text of each observing-log keyword."""
    return decoded.where(F.col("header_ok")).select(
        *keys,
        *[first_card("cards", kw).alias(f"{name}_text") for name, kw in OBSERVATION_KEYWORDS.items()])


def frame_observation_log(decoded: DataFrame, keys: tuple[str, ...] = ("night", "tag")) -> DataFrame:
    """Object, start time, exposure, airmass, filter and disperser per image."""
    text = observation_text(decoded, keys)
    return text.select(
        *keys,
        F.col("object_text").alias("object"),
        as_utc_timestamp("date_obs_text", separators="T").alias("date_obs"),
        as_double("exptime_text").alias("exptime"),
        as_double("airmass_text").alias("airmass"),
        F.col("filter_text").alias("filter"),
        F.col("disperser_text").alias("disperser"))


def index_images(files: DataFrame) -> DataFrame:
    """State and observing-log values of each listed file, from its header alone.

    ``files`` has path, file (its full path) and length. state is no_header,
    no_image (the header describes none), cut (data are missing) or complete.
    """
    read = materialize(decode_files(files.withColumnsRenamed({"path": "name", "file": "path"}), {"cards", "check"}),
                       "headers").withColumnRenamed("path", "file").withColumnRenamed("name", "path")
    checked = ("path", "length", "state", "stated_bitpix", "stated_width", "stated_height")
    logged = frame_observation_log(read, checked)
    without = read.where(~F.col("header_ok")).select(*checked)
    return logged.unionByName(without, allowMissingColumns=True).withColumnsRenamed(
        {"stated_bitpix": "bitpix", "stated_width": "width", "stated_height": "height"})


def logbook_header_mismatch(decoded: DataFrame, images_with_log: DataFrame) -> DataFrame:
    """Images whose logbook line disagrees with their header on target, exposure or airmass.

    ``images_with_log`` holds campaign images with their parsed logbook line
    (``log_*`` columns) and the trimmed logbook text of target, exptime and
    airmass (``logtext_*``).
    """
    text = observation_text(decoded)
    obs = text.select("night", "tag", "object_text", "exptime_text", "airmass_text",
                      as_double("exptime_text").alias("h_exptime"),
                      as_double("airmass_text").alias("h_airmass"))
    both = obs.join(images_with_log, ["night", "tag"], "inner")
    checks = F.array(
        F.when(F.col("object_text").isNotNull() & F.col("log_target").isNotNull()
               & (name_key("object_text") != name_key("log_target")),
               F.struct(F.lit("target").alias("field"), F.col("object_text").alias("header_value"),
                        F.col("logtext_target").alias("logbook_value"))),
        F.when(F.col("h_exptime").isNotNull() & F.col("log_exptime").isNotNull()
               & (F.abs(F.col("h_exptime") - F.col("log_exptime")) > 1e-6),
               F.struct(F.lit("exptime").alias("field"), F.col("exptime_text").alias("header_value"),
                        F.col("logtext_exptime").alias("logbook_value"))),
        F.when(F.col("h_airmass").isNotNull() & F.col("log_airmass").isNotNull()
               & (F.abs(F.col("h_airmass") - F.col("log_airmass")) > 1e-4),
               F.struct(F.lit("airmass").alias("field"), F.col("airmass_text").alias("header_value"),
                        F.col("logtext_airmass").alias("logbook_value"))),
    )
    return (both.select("night", "tag", F.explode(F.filter(checks, lambda s: s.isNotNull())).alias("m"))
            .select("night", "tag", "m.field", "m.header_value", "m.logbook_value"))


def night_exposure_time(log: DataFrame) -> DataFrame:
    """Per night: images with a readable header, open-shutter time, first and last start."""
    return (log.groupBy("night")
            .agg(F.count(F.lit(1)).alias("n_images"),
                 F.coalesce(F.sum("exptime"), F.lit(0.0)).alias("total_exptime"),
                 F.min("date_obs").alias("first_start"),
                 F.max("date_obs").alias("last_start")))


def delivery_latency_by_night(log: DataFrame, images: DataFrame) -> DataFrame:
    """Per night: seconds from exposure start to the first arrival of the file."""
    lat = materialize(log.where(F.col("date_obs").isNotNull())
           .join(images.select("night", "tag", "first_time"), ["night", "tag"], "inner")
           .select("night",
                   ((F.unix_micros("first_time") - F.unix_micros("date_obs")) / 1e6).alias("latency_s")), "latency")
    ext = lat.groupBy("night").agg(F.min("latency_s").alias("min_latency_s"),
                                   F.max("latency_s").alias("max_latency_s"))
    med = exact_median(lat, ["night"], "latency_s", "median_latency_s")
    return (med.join(ext, "night")
            .select("night", F.col("n").alias("n_images"), "min_latency_s", "median_latency_s",
                    "max_latency_s"))
