"""The campaign dataflow as lazy DataFrames.

listing (metadata only) -> logbook lookup by tag -> skip unusable images ->
catalog resolution -> one Arrow pass over the bytes of usable images ->
status per image -> spectra of good images.

Skipped images never have their bytes read. Bytes reach the Python pass
through a size-checked broadcast join, so they are never shuffled; only
small per-image products (a 576-value cutout, statuses) move between
stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow import DEFAULT_ROOT
from slitflow.operators.extract import spectra_long, spectrum_array
from slitflow.operators.frames import decode_work
from slitflow.operators.listing import campaign_images, file_versions
from slitflow.operators.logbook import read_logbook
from slitflow.operators.outcomes import status_column, with_labels
from slitflow.operators.params import with_params
from slitflow.operators.resolve import resolve_targets
from slitflow.session import materialize_observed

OUTCOME_COLUMNS = ["night", "tag", "path", "status", "error", "label"]


def select_version(images: DataFrame, raw: DataFrame, version: str = "newest") -> DataFrame:
    """Point each image at its newest (default) or oldest stored version."""
    if version == "newest":
        return images
    if version != "oldest":
        raise ValueError("version must be 'newest' or 'oldest'")
    versions = file_versions(raw).select(
        "path", F.col("modification_time").alias("first_time"),
        F.col("n_copies").alias("first_copies"), F.col("length").alias("first_length"),
        F.col("copy").alias("first_copy"))
    return (images.join(versions, ["path", "first_time"], "inner")
            .withColumn("modification_time", F.col("first_time"))
            .withColumn("n_copies", F.col("first_copies"))
            .withColumn("length", F.col("first_length"))
            .withColumn("copy", F.col("first_copy"))
            .drop("first_copies", "first_length", "first_copy"))


def campaign_params(raw: DataFrame, logbook_text: DataFrame, root: str = DEFAULT_ROOT,
                    nights: list[str] | None = None, images: DataFrame | None = None) -> DataFrame:
    """Campaign images with their logbook line, usable flag and parameters."""
    if images is None:
        images = campaign_images(raw, root)
    if nights is not None:
        images = images.where(F.col("night").isin(list(nights)))
    return with_params(images, read_logbook(logbook_text))


def resolved_params(params: DataFrame, targets: DataFrame) -> DataFrame:
    """Usable images with their catalog match."""
    return resolve_targets(params.where(F.col("usable")), targets)


@dataclass
class StagedImages:
    """The staged per-image table and the broadcast size its usable rows need."""

    table: DataFrame
    usable_bytes: int


def image_metadata(raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
                   root: str = DEFAULT_ROOT, nights: list[str] | None = None,
                   images: DataFrame | None = None) -> StagedImages:
    """Every campaign image with logbook parameters and catalog match, staged.

    This narrow per-image table is the work list of the decoding stage. It is
    written to the shared checkpoint folder once, so the listing, logbook and
    catalog shuffles run a single time per job and are never recomputed when
    an executor is lost during decoding.
    """
    params = (campaign_params(raw, logbook_text, root, nights, images)
              .withColumn("xpos_log", F.col("xpos")).withColumn("ypos_log", F.col("ypos")))
    meta = resolve_targets(params, targets).withColumn("inputs", F.struct(
        "target", "xpos", "ypos", "usable", F.when(F.col("usable"), F.col("catalog_target")).alias("catalog_target")))
    # The broadcast size of the decoding stage is measured during this write.
    record = F.coalesce(F.octet_length(F.col("copy.delivery_file")), F.octet_length("path"))
    staged, metrics = materialize_observed(
        meta, "images", [F.sum(F.when(F.col("usable"), F.lit(64) + record)).alias("usable_bytes")])
    return StagedImages(staged, int(metrics.get("usable_bytes") or 0))


def processed_images(raw: DataFrame, resolved: DataFrame, want=frozenset({"window"}),
                     keep: tuple[str, ...] = (), stage_work: bool = True,
                     estimate: int | None = None) -> DataFrame:
    """Decode the bytes of usable images once and give each its status.

    Positions are passed only for resolved images, so the extraction window
    is cut only where it can be used. Returns night, tag, path,
    modification_time, status, target (the catalog name), xpos, ypos, the
    requested products, and any ``keep`` columns of ``resolved``. ``estimate``
    is the broadcast size of the work list when already measured.
    """
    work = resolved.where(F.col("usable")).select(
        "path", "modification_time", "copy", "night", "tag",
        F.col("catalog_target").alias("target"), "resolved",
        F.when(F.col("resolved"), F.col("xpos")).alias("xpos"),
        F.when(F.col("resolved"), F.col("ypos")).alias("ypos"),
        *keep)
    decoded = decode_work(work, raw, set(want) | {"window"}, stage_work=stage_work,
                          estimate=estimate)
    status = status_column(F.lit(True), F.col("valid"), F.col("resolved"), F.col("in_bounds"))
    return decoded.withColumn("status", status)


# Logbook columns carried with each image for the per-image reports.
CONTEXT_COLUMNS = ["log_target", "log_filter", "log_disperser", "log_airmass", "log_seeing",
                   "log_exptime", "name_key", "xpos_log", "ypos_log", "inputs"]


def image_outcomes(raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
                   root: str = DEFAULT_ROOT, nights: list[str] | None = None,
                   images: DataFrame | None = None) -> DataFrame:
    """One row per campaign image: outcome columns plus ``modification_time``,
    the catalog ``target`` and the spectrum ``flux`` array (both null unless
    ok), ``catalog_target``/``resolved`` (null when skipped) and the logbook
    context columns of ``CONTEXT_COLUMNS``."""
    return outcomes_of_staged(raw, image_metadata(raw, logbook_text, targets, root, nights, images))


def outcomes_of_staged(raw: DataFrame, staged: StagedImages) -> DataFrame:
    """``image_outcomes`` for images whose metadata is already staged."""
    meta = staged.table
    processed = processed_images(raw, meta, keep=("catalog_target",) + tuple(CONTEXT_COLUMNS),
                                 stage_work=False, estimate=staged.usable_bytes)
    done = processed.select(
        "night", "tag", "path", "modification_time", "status",
        F.when(F.col("status") == "ok", F.col("target")).alias("target"),
        F.when(F.col("status") == "ok", spectrum_array()).alias("flux"),
        "catalog_target", "resolved", *CONTEXT_COLUMNS)
    skipped = meta.where(~F.col("usable")).select(
        "night", "tag", "path", "modification_time", F.lit("skipped").alias("status"),
        F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("array<double>").alias("flux"),
        F.lit(None).cast("string").alias("catalog_target"),
        F.lit(None).cast("boolean").alias("resolved"),
        *[F.col(c) if c != "name_key" else F.lit(None).cast("string").alias(c)
          for c in CONTEXT_COLUMNS])
    return with_labels(done.unionByName(skipped))


def outcomes_of(results: DataFrame) -> DataFrame:
    return results.select(*OUTCOME_COLUMNS)


def spectra_arrays_of(results: DataFrame) -> DataFrame:
    return results.where(F.col("status") == "ok").select("night", "tag", "target", "flux")


def spectra_of(results: DataFrame) -> DataFrame:
    return spectra_long(spectra_arrays_of(results))


def good_images(raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
                root: str = DEFAULT_ROOT, want=frozenset({"window"})) -> DataFrame:
    """Images whose status is ok, with decoded products and logbook position."""
    staged = image_metadata(raw, logbook_text, targets, root)
    processed = processed_images(raw, staged.table, want, stage_work=False, estimate=staged.usable_bytes)
    return processed.where(F.col("status") == "ok")
