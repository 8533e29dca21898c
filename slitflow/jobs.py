"""Ready-made jobs over a folder of campaign tables.

Each job takes a SparkSession and the folder holding ``raw_frames``,
``logbook``, ``targets``, ``reference_spectra`` and ``run_ledger`` (Parquet),
and returns a DataFrame. Jobs that write (runs, exports) write into a new
folder under the session's shared checkpoint folder unless given ``out_dir``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slitflow import DEFAULT_ROOT
from slitflow.functions.columns import name_key
from slitflow.operators import alignment, apertures, detector, lost_images, response
from slitflow.operators import headers as hdr
from slitflow.operators import listing, logbook as lb, outcomes as oc, params as pm, resolve as rs
from slitflow.operators import spectra as sp
from slitflow.operators import shapes
from slitflow.operators.extract import spectra_long, spectrum_array
from slitflow.operators.frames import decode_work
from slitflow.operators.safe_map import apply_with_outcomes as safe_apply
from slitflow.operators.safe_map import measure_frame
from slitflow.plans import campaign as cp
from slitflow.plans import runs
from slitflow.session import checkpoint_dir, materialize
from slitflow.sinks import fits_files
from slitflow.sinks.tables import read_by_night, with_night_marks, write_by_night, write_table
from slitflow.sources import tables as src
from slitflow import schemas


def run_folder(spark: SparkSession, name: str, inputs: str | None = None) -> str:
    """A folder for one job's outputs under the shared checkpoint folder: a new one, or that of ``inputs``."""
    mark = uuid.uuid4() if inputs is None else uuid.uuid5(uuid.NAMESPACE_URL, inputs)
    return os.path.join(checkpoint_dir(spark), "slitflow-runs", f"{name}-{mark.hex[:12]}")


def _inputs(spark: SparkSession, folder: str):
    return (src.read_raw_frames(spark, folder), src.read_logbook_text(spark, folder),
            src.read_targets(spark, folder))


def _results(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    raw, log, targets = _inputs(spark, folder)
    return cp.image_outcomes(raw, log, targets, root)


def _listed_content(spark: SparkSession, folder: str, root: str, want, min_axes: int = 2) -> DataFrame:
    """Newest bytes of every campaign image decoded once into ``want`` products."""
    raw = src.read_raw_frames(spark, folder)
    images = listing.campaign_images(raw, root).select("path", "modification_time", "copy", "night", "tag")
    return decode_work(images, raw, want, min_axes=min_axes)


# Listing and logbook -------------------------------------------------------

def list_campaign(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Campaign image files one directory below the root, newest version per path."""
    return listing.list_campaign(src.read_raw_frames(spark, folder), root)


def latest_frame_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored path with its newest version and delivery counts."""
    return listing.latest_frame_versions(src.read_raw_frames(spark, folder)).select(
        "path", "modification_time", "length", "n_deliveries", "n_versions")


def ignored_paths(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Stored paths the listing leaves out, with the reason."""
    return listing.ignored_paths(src.read_raw_frames(spark, folder), root)


def tags_in_several_nights(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """File names delivered under more than one night."""
    return listing.tags_in_several_nights(list_campaign(spark, folder, root))


def read_logbook(spark: SparkSession, folder: str) -> DataFrame:
    """The logbook as typed columns, one row per tag; fails on contradictory lines."""
    return lb.read_logbook(src.read_logbook_text(spark, folder))


def logbook_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Logbook cells that are present but unreadable as their column's type."""
    return lb.logbook_quarantine(src.read_logbook_text(spark, folder))


def repeated_logbook_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tags written on several lines and whether the lines contradict each other."""
    return lb.repeated_logbook_lines(src.read_logbook_text(spark, folder))


def image_params(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Target and position of each campaign image, or nulls when it must be skipped."""
    return pm.image_params(list_campaign(spark, folder, root), read_logbook(spark, folder))


def unlogged_frames(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Campaign images whose tag has no logbook line."""
    return pm.unlogged_frames(list_campaign(spark, folder, root), read_logbook(spark, folder))


def orphan_logbook_lines(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Logbook entries that describe no delivered campaign image."""
    return pm.orphan_logbook_lines(list_campaign(spark, folder, root), read_logbook(spark, folder))


def campaign_manifest_by_night(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per night: files, bytes, and how many are logged and usable."""
    raw, log, _ = _inputs(spark, folder)
    return pm.campaign_manifest_by_night(cp.campaign_params(raw, log, root))


# Decoding and headers -------------------------------------------------------

def decode_frames(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each campaign image's dimensions and physical pixel values, or valid=false."""
    return _listed_content(spark, folder, root, {"pixels"}).select(
        "night", "tag", "valid", "bitpix", "width", "height", "pixels")


def frame_headers(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every value card of each readable campaign image header."""
    return hdr.frame_headers(_listed_content(spark, folder, root, {"cards"}))


def frame_observation_log(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Object, start, exposure, airmass, filter and disperser from each image header."""
    return hdr.frame_observation_log(_listed_content(spark, folder, root, {"cards"}))


def frame_pixel_statistics(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Pixel counts, NaNs, min, max, mean and median of each valid image."""
    return (_listed_content(spark, folder, root, {"stats"}).where(F.col("valid"))
            .select("night", "tag", "n_pixels", "n_nan", "min_value", "max_value", "mean_value",
                    "median_value"))


def logbook_header_mismatch(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Images whose logbook line disagrees with their header on target, exposure or airmass."""
    raw, log_text, _ = _inputs(spark, folder)
    log = lb.read_logbook_with_text(log_text).select(
        "tag", F.col("target").alias("log_target"), F.col("exptime").alias("log_exptime"),
        F.col("airmass").alias("log_airmass"), F.col("text_target").alias("logtext_target"),
        F.col("text_exptime").alias("logtext_exptime"), F.col("text_airmass").alias("logtext_airmass"))
    images = listing.list_campaign(raw, root).select("night", "tag").join(log, "tag", "inner")
    return hdr.logbook_header_mismatch(_listed_content(spark, folder, root, {"cards"}), images)


def night_exposure_time(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per night: images, open-shutter time, first and last exposure start."""
    return hdr.night_exposure_time(frame_observation_log(spark, folder, root))


def delivery_latency_by_night(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per night: seconds from exposure start to the first arrival in storage."""
    images = listing.campaign_images(src.read_raw_frames(spark, folder), root)
    return hdr.delivery_latency_by_night(frame_observation_log(spark, folder, root), images)


# Resolution, outcomes and the whole job -------------------------------------

def resolve_targets(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Catalog data for each usable image's target; resolved=false when unknown."""
    raw, log, targets = _inputs(spark, folder)
    return cp.resolved_params(cp.campaign_params(raw, log, root), targets).select(
        "night", "tag", "target", "catalog_target", "ra_deg", "dec_deg", "resolved")


def unresolved_target_names(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Target names the catalog does not resolve, with the images they affect."""
    raw, log, targets = _inputs(spark, folder)
    return rs.unresolved_target_names(cp.resolved_params(cp.campaign_params(raw, log, root), targets))


def extract_campaign(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT,
                     out_dir: str | None = None) -> DataFrame:
    """The whole job: outcomes of every image, spectra and outcomes written by night."""
    raw, log, targets = _inputs(spark, folder)
    out_dir = out_dir or run_folder(spark, "extract_campaign")
    return runs.run_campaign(spark, raw, log, targets, out_dir, root).outcomes


def campaign_run_summary(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Images found, processed, good and in each error class."""
    return oc.campaign_run_summary(_results(spark, folder, root))


def nightly_run_summary(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The run summary for each observing night."""
    return oc.nightly_run_summary(_results(spark, folder, root))


def failure_report(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each failed image with its error class."""
    return oc.failure_report(_results(spark, folder, root))


def images_with_status(spark: SparkSession, folder: str, status: str = "ok",
                       root: str = DEFAULT_ROOT) -> DataFrame:
    """Outcome rows of one status."""
    return oc.images_with_status(_results(spark, folder, root), status)


def outcomes_by_target(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Processed images and their outcomes per target."""
    res = _results(spark, folder, root).where(F.col("status") != "skipped")
    key = F.when(F.col("resolved"), F.col("catalog_target")).otherwise(name_key("log_target"))
    s = F.col("status")
    return (res.groupBy(key.alias("target_key"))
            .agg(F.count(F.lit(1)).alias("n_processed"), F.count_if(s == "ok").alias("n_ok"),
                 F.count_if(s == "value_error").alias("n_value"),
                 F.count_if(s == "remote_error").alias("n_remote"),
                 F.count_if(s == "index_error").alias("n_index")))


def outcomes_by_disperser(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Processed and good images per filter and disperser pair."""
    res = _results(spark, folder, root).where(F.col("status") != "skipped")
    return (res.groupBy(F.col("log_filter").alias("filter"), F.col("log_disperser").alias("disperser"))
            .agg(F.count(F.lit(1)).alias("n_processed"), F.count_if(F.col("status") == "ok").alias("n_ok")))


def night_conditions_vs_outcomes(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each night's success rate beside its mean seeing and airmass."""
    res = _results(spark, folder, root).where(F.col("status") != "skipped")
    return (res.groupBy("night")
            .agg(F.count(F.lit(1)).alias("n_processed"),
                 (F.count_if(F.col("status") == "ok") / F.count(F.lit(1))).alias("ok_fraction"),
                 F.avg("log_seeing").alias("mean_seeing"),
                 F.avg("log_airmass").alias("mean_airmass")))


def status_changes_since_ledger(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Images whose fresh outcome differs from the earlier run's recorded status."""
    return runs.status_changes_since_ledger(_results(spark, folder, root),
                                            src.read_run_ledger(spark, folder))


def redelivery_status_changes(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Outcome of the oldest and newest version of each re-delivered image."""
    raw, log, targets = _inputs(spark, folder)
    images = listing.campaign_images(raw, root).where(F.col("n_versions") >= 2)
    new = cp.image_outcomes(raw, log, targets, root, images=images)
    old = cp.image_outcomes(raw, log, targets, root, images=cp.select_version(images, raw, "oldest"))
    return (images.select("night", "tag", "n_versions")
            .join(old.select("night", "tag", F.col("status").alias("old_status")), ["night", "tag"])
            .join(new.select("night", "tag", F.col("status").alias("new_status")), ["night", "tag"]))


# Spectra --------------------------------------------------------------------

def _arrays(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    return cp.spectra_arrays_of(_results(spark, folder, root))


def extract_spectra(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """64-bin box-extracted spectrum of each good image, one row per bin."""
    return cp.spectra_of(_results(spark, folder, root))


def spectra_as_arrays(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each good image's spectrum as one 64-value array."""
    return sp.spectra_as_arrays(_arrays(spark, folder, root))


def calibrate_spectra(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Spectra divided bin by bin by the target's reference spectrum."""
    return sp.calibrate_spectra(_arrays(spark, folder, root), src.read_reference_spectra(spark, folder))


def fit_spectra(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Least-squares line of flux against bin per spectrum."""
    return sp.fit_spectra(_arrays(spark, folder, root))


def sigma_clipped_fit(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Line fit per spectrum with iterative three-sigma rejection."""
    return sp.sigma_clipped_fit(_arrays(spark, folder, root))


def target_coadd(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Mean and spread of each target's spectra, bin by bin."""
    return sp.target_coadd(_arrays(spark, folder, root))


def approx_flux_median(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Approximate median flux per target and bin."""
    return sp.approx_flux_median(_arrays(spark, folder, root))


def targets_without_reference(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Observed targets whose reference spectrum is missing or unusable in some bins."""
    return sp.targets_without_reference(_arrays(spark, folder, root),
                                        src.read_reference_spectra(spark, folder))


def _calibrated_with_log(spark: SparkSession, folder: str, root: str) -> DataFrame:
    res = _results(spark, folder, root).where(F.col("status") == "ok")
    arrays = res.select("night", "tag", "target", "flux", F.col("log_disperser").alias("disperser"),
                        F.col("log_airmass").alias("airmass"))
    return sp.calibrate_spectra(arrays, src.read_reference_spectra(spark, folder),
                                keep=("disperser", "airmass"))


def disperser_throughput(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Mean calibrated ratio per disperser and bin."""
    return sp.disperser_throughput(_calibrated_with_log(spark, folder, root))


def nightly_extinction(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Extinction per night, target and bin from the ratio's fall with airmass."""
    return sp.nightly_extinction(_calibrated_with_log(spark, folder, root))


def site_transmission_curve(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The atmosphere's transmission per bin over the season, from all targets and setups together."""
    return sp.site_transmission(_calibrated_with_header(spark, folder, root))


def _calibrated_with_header(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Calibrated bins with the exposure, airmass, filter and disperser of the image's own header."""
    good = _good(spark, folder, root, {"window", "cards"}).withColumn("flux", spectrum_array())
    observed = hdr.frame_observation_log(good, ("night", "tag", "target", "flux"))
    return sp.calibrate_spectra(observed, src.read_reference_spectra(spark, folder),
                                keep=("exptime", "airmass", "filter", "disperser"))


def flux_calibrated_targets(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT,
                            out_dir: str | None = None) -> DataFrame:
    """Every target's true spectrum, from the instrument response learned on targets with a reference.

    Writes each setup's response (``response``) and each image's calibrated spectrum (``calibrated``, by night).
    """
    out_dir = out_dir or run_folder(spark, "flux_calibrated_targets")
    calibrated = materialize(_calibrated_with_header(spark, folder, root), "calibrated")
    learned = response.setup_response(calibrated, sp.site_transmission(calibrated))
    write_table(learned, os.path.join(out_dir, "response"))
    learned = spark.read.schema(learned.schema).parquet(os.path.join(out_dir, "response"))
    spectra = response.true_spectra(calibrated, learned)
    write_by_night(spectra, os.path.join(out_dir, "calibrated"))
    return sp.mean_per_bin(read_by_night(spark, os.path.join(out_dir, "calibrated"), spectra.schema))


def align_spectra_to_reference(spark: SparkSession, folder: str, max_shift: int = 8,
                               root: str = DEFAULT_ROOT) -> DataFrame:
    """Each spectrum shifted onto the wavelengths of its target's reference."""
    return alignment.align_spectra(_arrays(spark, folder, root), src.read_reference_spectra(spark, folder), max_shift)


def observed_arrays(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each good image's spectrum with the start of its exposure: night, tag, target, flux, date_obs."""
    good = _good(spark, folder, root, {"window", "cards"}).withColumn("flux", spectrum_array())
    return hdr.frame_observation_log(good, ("night", "tag", "target", "flux")).select(
        "night", "tag", "target", "flux", "date_obs")


def compare_aperture_widths(spark: SparkSession, folder: str, half_widths: tuple[int, ...] = (0, 1, 2),
                            root: str = DEFAULT_ROOT) -> DataFrame:
    """Signal to noise of the whole campaign under several aperture widths, and the best per disperser."""
    raw, log, targets = _inputs(spark, folder)
    staged = cp.image_metadata(raw, log, targets, root)
    images = cp.processed_images(raw, staged.table, keep=("log_disperser",), stage_work=False,
                                 estimate=staged.usable_bytes).where(F.col("status") == "ok")
    return apertures.compare_aperture_widths(images.withColumnRenamed("log_disperser", "disperser"), half_widths)


def extract_flat_fielded(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT,
                         out_dir: str | None = None) -> DataFrame:
    """Spectra of images corrected with the season's master bias and flat frames, which are written too."""
    out_dir = out_dir or run_folder(spark, "extract_flat_fielded")
    raw, log, targets = _inputs(spark, folder)
    params = materialize(cp.campaign_params(raw, log, root), "params")
    frames = {kind: detector.calibration_frames(params, kind) for kind in ("bias", "flat")}
    length = detector.run_length(max(f.count() for f in frames.values()))

    def stored(runs_of_frames: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        write_table(detector.median_runs(runs_of_frames), path)
        return spark.read.parquet(path)

    bias = stored(detector.pixel_runs(frames["bias"], raw, length), "master_bias")
    flats = materialize(detector.pixel_runs(frames["flat"], raw, length), "flat-runs")
    flat = stored(detector.flat_runs(flats, bias), "master_flat")
    corrected = detector.correct_windows(_good(spark, folder, root, {"window"}), bias, flat, length)
    return spectra_long(corrected.withColumn("flux", spectrum_array()))


def recover_lost_images(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Spectra of valid images that the logbook cannot place, found by their headers and pixels."""
    raw, log, targets = _inputs(spark, folder)
    lost = lost_images.lost_images(cp.campaign_params(raw, log, root), raw, targets)
    return lost_images.recover_spectra(lost, raw)


def spectrum_outliers(spark: SparkSession, folder: str, limit: float = 2.0, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each good spectrum's distance from its target's co-add, in units of the bin spread."""
    return sp.spectrum_outliers(materialize(_arrays(spark, folder, root), "arrays"), limit)


def target_catalog_coverage(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Nights, good images and airmass range of each catalog object, also of those never observed."""
    results = _results(spark, folder, root).where(F.col("resolved"))
    return rs.target_catalog_coverage(src.read_targets(spark, folder), results)


def campaign_summary_trend(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The run summary per calendar week, with success rate and median seeing."""
    return oc.weekly_run_summary(materialize(_results(spark, folder, root).select(
        "night", "status", "log_seeing"), "outcomes"))


def _good(spark: SparkSession, folder: str, root: str, want) -> DataFrame:
    raw, log, targets = _inputs(spark, folder)
    return cp.good_images(raw, log, targets, root, want)


def approx_background_quantiles(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of sky background per night."""
    return sp.approx_background_quantiles(_good(spark, folder, root, {"window"}))


def saturated_windows(spark: SparkSession, folder: str, level: float = 60000.0,
                      root: str = DEFAULT_ROOT) -> DataFrame:
    """Good images with saturated or cosmic-ray pixels in the aperture."""
    return sp.saturated_windows(_good(spark, folder, root, {"window"}), level)


def refine_trace_positions(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Trace row of each good image refined by iterative centroiding."""
    return _good(spark, folder, root, {"window", "trace"}).select(
        "night", "tag", "ypos", "refined_ypos", "centroid", "rounds")


def target_check_by_spectrum(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Images whose spectral shape looks more like another target's."""
    return shapes.target_check_by_spectrum(_arrays(spark, folder, root))


def cluster_spectral_shapes(spark: SparkSession, folder: str, k: int = 8, seed: int = 7,
                            root: str = DEFAULT_ROOT) -> DataFrame:
    """Unsupervised groups of spectral shapes (k-means on mean-normalised spectra)."""
    return shapes.cluster_spectral_shapes(_arrays(spark, folder, root), k, seed)


# Outputs and reruns ---------------------------------------------------------

def write_spectra(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT,
                  out_dir: str | None = None) -> DataFrame:
    """Write spectra partitioned by night and return the table read back.

    Every night with images is replaced, also if none of them is good any more; other nights stay.
    """
    out_dir = out_dir or run_folder(spark, "write_spectra")
    path = os.path.join(out_dir, "spectra")
    spectra = materialize(extract_spectra(spark, folder, root), "spectra")
    without = list_campaign(spark, folder, root).join(spectra.select("night").distinct(), "night", "left_anti")
    write_by_night(with_night_marks(spectra, without), path)
    return read_by_night(spark, path, schemas.SPECTRA)


def export_spectrum_files(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT,
                          out_dir: str | None = None) -> DataFrame:
    """One FITS file per spectrum, written under the output folder."""
    out_dir = out_dir or run_folder(spark, "export_spectrum_files")
    exported = fits_files.export_spectrum_files(_arrays(spark, folder, root), out_dir)
    exported.write.mode("overwrite").parquet(os.path.join(out_dir, "_index"))
    return spark.read.schema(fits_files.EXPORT_SCHEMA).parquet(os.path.join(out_dir, "_index"))


def read_spectrum_files(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT,
                        out_dir: str | None = None) -> DataFrame:
    """Export spectra as FITS files, then load them back as long spectra rows."""
    out_dir = out_dir or run_folder(spark, "read_spectrum_files")
    export_spectrum_files(spark, folder, root, out_dir)
    return fits_files.read_spectrum_files(spark, out_dir)


def extract_selected_nights(spark: SparkSession, folder: str,
                            nights: tuple[str, ...] = ("20170605", "20170606"),
                            root: str = DEFAULT_ROOT, out_dir: str | None = None) -> DataFrame:
    """The whole job for chosen nights only, replacing just those nights' outputs."""
    raw, log, targets = _inputs(spark, folder)
    out_dir = out_dir or run_folder(spark, "extract_selected_nights")
    return runs.run_nights(spark, raw, log, targets, out_dir, list(nights), root).outcomes


def resume_after_stop(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT,
                      out_dir: str | None = None) -> DataFrame:
    """Process only images whose newest version has no finished attempt in the ledger.

    Without ``out_dir``, all calls for one input folder share one output folder,
    so a call finds the attempts that earlier ones finished.
    """
    raw, log, targets = _inputs(spark, folder)
    out_dir = out_dir or run_folder(spark, "resume_after_stop", f"{folder.rstrip('/')} {root}")
    return runs.run_resume(spark, raw, log, targets, src.read_run_ledger(spark, folder), out_dir, root)


def extract_since(spark: SparkSession, folder: str, since: str = "2017-06-20 00:00:00",
                  root: str = DEFAULT_ROOT, out_dir: str | None = None) -> DataFrame:
    """Process images whose newest version is later than ``since`` (UTC) and upsert outputs."""
    raw, log, targets = _inputs(spark, folder)
    out_dir = out_dir or run_folder(spark, "extract_since")
    instant = dt.datetime.fromisoformat(since)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return runs.run_since(spark, raw, log, targets, out_dir, instant, root)


def apply_with_outcomes(spark: SparkSession, folder: str, fn=measure_frame,
                        root: str = DEFAULT_ROOT) -> DataFrame:
    """Apply a per-image function to usable images; three error classes become outcomes."""
    raw, log, _ = _inputs(spark, folder)
    usable = cp.campaign_params(raw, log, root).where(F.col("usable"))
    return safe_apply(usable, raw, fn)
