"""Campaign runs that write their outputs: full, per night, resumed, incremental, corrected.

A run decodes each image once: its outcome, its spectrum and the logbook and
catalog values it came from are written in one pass, and the spectra table and
the summary are read from what was written. Both tables are partitioned by
night. Runs over whole nights replace those nights, so reruns change nothing.
Runs over single images append only those images' new rows, and readers keep
the newest (see ``sinks.tables``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow import DEFAULT_ROOT, schemas
from slitflow.operators.listing import campaign_images
from slitflow.operators.outcomes import campaign_run_summary, nightly_run_summary
from slitflow.plans.campaign import (StagedImages, image_metadata, image_outcomes, outcomes_of, outcomes_of_staged,
                                     spectra_of)
from slitflow.session import materialize
from slitflow.sinks import tables
from slitflow.sources.files import as_deliveries, list_files
from slitflow.sources.tables import read_logbook_csv


@dataclass
class CampaignRun:
    """Outputs of a run, read back from storage."""

    outcomes: DataFrame
    spectra: DataFrame
    summary: DataFrame


# Outcome rows as stored: the outcome columns, the catalog target and the
# spectrum of ok images, and the values that decided how the image was processed.
STORED_OUTCOMES = T.StructType(schemas.OUTCOMES.fields + [
    T.StructField("target", T.StringType()),
    T.StructField("flux", T.ArrayType(T.DoubleType())),
    T.StructField("inputs", schemas.INPUTS),
])


def _paths(out_dir: str) -> dict[str, str]:
    return {name: os.path.join(out_dir, name) for name in ("outcomes", "spectra", "summary", "ledger")}


def _stored_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return tables.read_images(spark, _paths(out_dir)["outcomes"], STORED_OUTCOMES, "status")


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return _stored_outcomes(spark, out_dir).select(*schemas.OUTCOMES.fieldNames())


def read_spectra(spark: SparkSession, out_dir: str) -> DataFrame:
    return tables.read_images(spark, _paths(out_dir)["spectra"], schemas.SPECTRA, "bin")


def compact_run(spark: SparkSession, out_dir: str, nights: list[str]) -> None:
    """Drop superseded rows of the given nights from a run's tables."""
    paths = _paths(out_dir)
    tables.compact(spark, paths["outcomes"], STORED_OUTCOMES, "status", nights)
    tables.compact(spark, paths["spectra"], schemas.SPECTRA, "bin", nights)


def write_results(spark: SparkSession, results: DataFrame, out_dir: str,
                  nights: list[str] | None = None, summarise=nightly_run_summary) -> CampaignRun:
    """Write outcomes once (with each good image's spectrum), then spectra and summary from them.

    The decoding runs a single time: the outcome write is the only pass over
    it. With ``nights``, only those nights are replaced, whether ``results``
    holds rows of them or not, and ``summarise`` reports them; otherwise all earlier output is.
    """
    paths = _paths(out_dir)
    stored = results.select(*STORED_OUTCOMES.fieldNames())
    chosen = None if nights is None else spark.createDataFrame([(n,) for n in nights], "night string")
    mark = (lambda rows: rows) if chosen is None else (lambda rows: tables.with_night_marks(rows, chosen))
    replace = "all" if chosen is None else "nights"
    tables.write_by_night(mark(stored), paths["outcomes"], replace)
    written = _stored_outcomes(spark, out_dir)
    if nights is not None:
        written = written.where(F.col("night").isin(list(nights)))
    tables.write_by_night(mark(spectra_of(written).select(*schemas.SPECTRA.fieldNames())), paths["spectra"], replace)
    summary = summarise(written) if nights is not None else campaign_run_summary(written)
    tables.write_table(summary, paths["summary"])
    return CampaignRun(read_outcomes(spark, out_dir), read_spectra(spark, out_dir),
                       spark.read.parquet(paths["summary"]))


def run_campaign(spark: SparkSession, raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
                 out_dir: str, root: str = DEFAULT_ROOT) -> CampaignRun:
    """The whole job over every campaign image; replaces all earlier output."""
    return write_results(spark, image_outcomes(raw, logbook_text, targets, root), out_dir)


def run_nights(spark: SparkSession, raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
               out_dir: str, nights: list[str], root: str = DEFAULT_ROOT) -> CampaignRun:
    """The whole job for the listed nights; other nights' outputs stay as they were.

    The listing reads metadata only; image bytes are read only for files of
    the listed nights that survive the logbook checks.
    """
    results = image_outcomes(raw, logbook_text, targets, root, nights=list(nights))
    run = write_results(spark, results, out_dir, nights=list(nights))
    listed = F.col("night").isin(list(nights))
    return CampaignRun(run.outcomes.where(listed), run.spectra.where(listed), run.summary)


def run_files(spark: SparkSession, data_dir: str, logbook_csv: str, targets: DataFrame, out_dir: str,
              nights: list[str] | None = None) -> CampaignRun:
    """The whole job on stored files: FITS images in ``data_dir``/NIGHT/ and a logbook as CSV.

    The files are listed first. Only those that the logbook places are opened,
    and of them only the header and the rows around the spectrum are read.
    """
    pattern = "*/*.fits" if nights is None else "{" + ",".join(nights) + "}/*.fits"
    listed = materialize(as_deliveries(list_files(spark, data_dir, pattern), data_dir), "listing")
    results = image_outcomes(listed, read_logbook_csv(spark, logbook_csv), targets, data_dir)
    run = write_results(spark, results, out_dir, nights, campaign_run_summary)
    listed_only = F.lit(True) if nights is None else F.col("night").isin(list(nights))
    return CampaignRun(run.outcomes.where(listed_only), run.spectra.where(listed_only), run.summary)


def run_since(spark: SparkSession, raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
              out_dir: str, since, root: str = DEFAULT_ROOT) -> DataFrame:
    """Process images whose newest version is later than ``since`` and upsert their outputs.

    Only the rows of changed images are written; images that left the listing
    lose theirs. Returns the fresh outcome rows.
    """
    images = campaign_images(raw, root)
    since_col = since if isinstance(since, Column) else F.lit(since).cast("timestamp")
    changed = images.where(F.col("modification_time") > since_col)
    results = materialize(image_outcomes(raw, logbook_text, targets, root, images=changed))
    _upsert(spark, results, images, out_dir)
    return outcomes_of(results)


def _upsert(spark: SparkSession, results: DataFrame, images: DataFrame, out_dir: str) -> None:
    """Store new rows of the images in ``results``, and mark those no longer in ``images`` as removed."""
    paths = _paths(out_dir)
    tables.ensure_table(spark, paths["outcomes"], T.StructType([*STORED_OUTCOMES.fields, tables.CHANGE]), "night")
    tables.ensure_table(spark, paths["spectra"], T.StructType([*schemas.SPECTRA.fields, tables.CHANGE]), "night")
    gone = materialize(read_outcomes(spark, out_dir).select("night", "tag")
                       .join(images.select("night", "tag"), ["night", "tag"], "left_anti"), "gone")
    change = tables.next_change(spark, paths["outcomes"], paths["spectra"])
    _append_spectra(results, gone, paths["spectra"], change)
    tables.append_images(results.select(*STORED_OUTCOMES.fieldNames()), gone, paths["outcomes"], change)


def _append_spectra(results: DataFrame, gone: DataFrame, path: str, change: int) -> None:
    without = results.where(F.col("status") != "ok").select("night", "tag").unionByName(gone)
    tables.append_images(spectra_of(results).select(*schemas.SPECTRA.fieldNames()), without, path, change)


def run_corrected(spark: SparkSession, raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
                  out_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Process again the images that a corrected logbook or catalog affects, and those never processed.

    Each stored outcome carries the target, position, usable flag and catalog
    name it came from. Images for which any of these differs now are opened
    again; all others keep their rows. Returns the fresh outcome rows, none if
    nothing was corrected.
    """
    staged = image_metadata(raw, logbook_text, targets, root)
    earlier = _stored_outcomes(spark, out_dir).select("night", "tag", F.col("inputs").alias("earlier"))
    affected = (staged.table.join(earlier, ["night", "tag"], "left")
                .where(~F.col("earlier").eqNullSafe(F.col("inputs"))).drop("earlier"))
    results = materialize(outcomes_of_staged(raw, StagedImages(materialize(affected, "affected"), staged.usable_bytes)))
    _upsert(spark, results, staged.table, out_dir)
    return outcomes_of(results)


def merge_redelivered(spark: SparkSession, raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
                      spectra_dir: str, used_versions: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Upsert a spectra table after re-deliveries.

    ``used_versions`` gives (night, tag, modification_time) of the version each
    stored image was extracted from. Images whose newest version differs
    lose all their rows and get the rows of the newest version (none if it is
    no longer ok); images no longer in the listing lose their rows. Nothing is
    written for other images. Returns the merged table.
    """
    images = campaign_images(raw, root)
    used = used_versions.select("night", "tag", F.col("modification_time").alias("used_time"))
    changed = (images.join(used, ["night", "tag"], "left")
               .where(F.col("used_time").isNull() | (F.col("used_time") != F.col("modification_time")))
               .drop("used_time"))
    gone = used.join(images.select("night", "tag"), ["night", "tag"], "left_anti").select("night", "tag")
    results = materialize(image_outcomes(raw, logbook_text, targets, root, images=changed))
    _append_spectra(results, gone, spectra_dir, tables.next_change(spark, spectra_dir))
    return tables.read_images(spark, spectra_dir, schemas.SPECTRA, "bin")


def done_versions(ledger: DataFrame) -> DataFrame:
    """(path, modification_time) versions with a finished attempt."""
    return (ledger.where(F.col("status").isNotNull())
            .select("path", "modification_time").distinct())


def _ledger_so_far(spark: SparkSession, ledger: DataFrame, ledger_dir: str) -> DataFrame:
    tables.ensure_table(spark, ledger_dir, schemas.RUN_LEDGER)
    return ledger.unionByName(spark.read.schema(schemas.RUN_LEDGER).parquet(ledger_dir))


def run_resume(spark: SparkSession, raw: DataFrame, logbook_text: DataFrame, targets: DataFrame,
               ledger: DataFrame, out_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Restart a stopped run: process only images whose newest version has no finished attempt.

    The given ledger is read, never modified; this job's finished attempts are
    appended to ``out_dir/ledger`` and count as done on the next call.
    Outcomes and spectra of the processed images are upserted by (night, tag)
    into ``out_dir``: rows of done images stay as they are, and a rerun after
    a stop between the upsert and the ledger append supersedes the same rows
    instead of adding them twice. Images that left the listing lose their rows.
    Returns the fresh outcome rows.
    """
    paths = _paths(out_dir)
    ledger_all = _ledger_so_far(spark, ledger, paths["ledger"])
    images = campaign_images(raw, root)
    todo = images.join(done_versions(ledger_all), ["path", "modification_time"], "left_anti")
    results = materialize(image_outcomes(raw, logbook_text, targets, root, images=todo))
    _upsert(spark, results, images, out_dir)
    next_id = ledger_all.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0] + 1
    now = F.current_timestamp()
    attempts = results.select(
        (F.lit(next_id) + F.monotonically_increasing_id()).alias("attempt_id"),
        "path", "modification_time", "status", now.alias("started_at"), now.alias("finished_at"))
    attempts.write.mode("append").parquet(paths["ledger"])
    return outcomes_of(results)


def status_changes_since_ledger(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Images whose fresh status differs from the latest finished status in the ledger."""
    latest = (ledger.where(F.col("status").isNotNull())
              .groupBy("path")
              .agg(F.max_by(F.struct("status", "modification_time"),
                            F.struct("finished_at", "attempt_id")).alias("l")))
    return (outcomes.join(latest, "path", "inner")
            .where(F.col("l.status") != F.col("status"))
            .select("night", "tag", F.col("l.status").alias("old_status"),
                    F.col("status").alias("new_status"),
                    (F.col("l.modification_time") == F.col("modification_time")).alias("same_version")))
