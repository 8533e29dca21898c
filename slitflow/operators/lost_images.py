"""Spectra of valid images that the logbook cannot place, from their own headers and pixels.

A first pass reads headers only and finds the images worth a search; a second
one decodes whole frames of those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.operators.extract import spectrum_array
from slitflow.operators.frames import WINDOW_HALF, WINDOW_LENGTH, decode_work
from slitflow.operators.headers import first_card
from slitflow.operators.resolve import resolve_targets


def lost_images(params: DataFrame, raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Images without a spectrum whose header names a catalog target; those marked as skipped stay out.

    ``params`` are all campaign images with their logbook line and usable flag.
    """
    work = params.select("path", "modification_time", "copy", F.col("copy").alias("record"), "night", "tag", "usable", "log_skip",
                         F.col("log_xpos").alias("xpos_log"), F.col("log_ypos").alias("ypos_log"),
                         F.col("target").alias("log_target"))
    seen = (decode_work(work, raw, {"cards"}).where(F.col("valid") & ~F.coalesce("log_skip", F.lit(False)))
            .withColumn("object", first_card("cards", "OBJECT")).drop("cards"))
    x, y = F.col("xpos_log"), F.col("ypos_log")
    fits = ((x >= 0) & (x <= F.col("width") - WINDOW_LENGTH) & (y >= WINDOW_HALF)
            & (y <= F.col("height") - 1 - WINDOW_HALF))
    unplaced = (resolve_targets(seen.withColumn("target", F.col("log_target")), targets)
                .withColumn("done", F.col("usable") & F.col("resolved") & F.coalesce(fits, F.lit(False)))
                .where(~F.col("done")).select(*seen.columns))
    return (resolve_targets(unplaced.withColumn("target", F.col("object")), targets).where("resolved")
            .select("path", "modification_time", F.col("record").alias("copy"), "night", "tag",
                    F.col("catalog_target").alias("target"), x.alias("xpos"), y.alias("ypos")))


def recover_spectra(lost: DataFrame, raw: DataFrame) -> DataFrame:
    """Extract each lost image at its logbook position if the window fits there, else where its spectrum is found.

    Frames too small for a window give no rows.
    """
    found = decode_work(lost, raw, {"located"}).where(F.col("located_xpos").isNotNull())
    return found.select("night", "tag", "target", F.col("located_xpos").alias("xpos"), F.col("located_ypos").alias("ypos"),
                        F.posexplode(spectrum_array("located_window")).alias("bin", "flux"))
