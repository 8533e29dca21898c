"""Spectrum products: calibration, line fits, co-adds and per-group reports.

Spectra travel as one row per image with a 64-value ``flux`` array, so
per-image work (fits, calibration against a broadcast reference array) needs
no shuffle; long (bin) rows are produced only where a report groups by bin,
and those group-bys pre-aggregate map-side, so a hot target or night costs
no more than a cold one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.operators.extract import WINDOW_LENGTH, aperture_pixels, background_pixels

# Largest reference table (target x bin rows) that is broadcast.
MAX_REFERENCE_ROWS = 5_000_000


def spectra_as_arrays(arrays: DataFrame) -> DataFrame:
    return arrays.select("night", "tag", "target", "flux")


def reference_arrays(reference: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """target -> 64-value arrays of ref_flux and wavelength_nm (null where missing)."""
    ref = reference.select("target", "bin", "wavelength_nm", "ref_flux").distinct()
    per_target = ref.groupBy("target").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", F.struct("ref_flux", "wavelength_nm")))).alias("m"))
    return per_target.select(
        "target",
        F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                    lambda b: F.try_element_at(F.col("m"), b)).alias("ref"))


def calibrate_spectra(arrays: DataFrame, reference: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each spectrum bin divided by the target's reference flux; one row per bin.

    ``keep`` names per-image columns of ``arrays`` to carry onto every bin row.
    """
    ref = reference_arrays(reference)
    if reference.limit(MAX_REFERENCE_ROWS + 1).count() <= MAX_REFERENCE_ROWS:
        ref = F.broadcast(ref)
    joined = arrays.join(ref, "target", "left")
    rows = joined.select(
        "night", "tag", "target", *keep,
        F.posexplode(F.arrays_zip(F.col("flux").alias("flux"),
                                  F.coalesce(F.col("ref"), F.array_repeat(F.lit(None).cast(
                                      "struct<ref_flux:double,wavelength_nm:double>"), F.size("flux")))
                                  .alias("ref"))).alias("bin", "z"))
    return rows.select(
        "night", "tag", "target", F.col("bin").cast("int").alias("bin"),
        F.col("z.flux").alias("flux"), *keep,
        F.col("z.ref.wavelength_nm").alias("wavelength_nm"),
        F.col("z.ref.ref_flux").alias("ref_flux"),
        F.try_divide(F.col("z.flux"), F.col("z.ref.ref_flux")).alias("ratio"))


def _points(flux: str = "flux") -> Column:
    """(bin, flux) structs of the non-NaN bins."""
    return F.filter(F.transform(F.col(flux), lambda f, i: F.struct(i.cast("double").alias("x"), f.alias("y"))),
                    lambda p: ~F.isnan(p["y"]))


def fit_spectra(arrays: DataFrame) -> DataFrame:
    """Least-squares line flux = intercept + slope * bin per image, over non-NaN bins."""
    pts = arrays.select("night", "tag", _points().alias("p"))
    n = F.size("p").cast("double")
    mx = F.aggregate("p", F.lit(0.0), lambda a, q: a + q["x"])
    my = F.aggregate("p", F.lit(0.0), lambda a, q: a + q["y"])
    step = pts.select("night", "tag", "p", n.alias("n"),
                      F.try_divide(mx, n).alias("mx"), F.try_divide(my, n).alias("my"))
    sxx = F.aggregate("p", F.lit(0.0), lambda a, q: a + (q["x"] - F.col("mx")) * (q["x"] - F.col("mx")))
    sxy = F.aggregate("p", F.lit(0.0), lambda a, q: a + (q["x"] - F.col("mx")) * (q["y"] - F.col("my")))
    syy = F.aggregate("p", F.lit(0.0), lambda a, q: a + (q["y"] - F.col("my")) * (q["y"] - F.col("my")))
    sums = step.select("night", "tag", "n", "mx", "my", sxx.alias("sxx"), sxy.alias("sxy"), syy.alias("syy"))
    slope = F.try_divide("sxy", "sxx")
    ok = F.col("n") >= 2
    r2 = 1 - F.try_divide(F.col("syy") - slope * F.col("sxy"), F.col("syy"))
    return sums.select(
        "night", "tag",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") != 0), r2).alias("r2"),
        F.col("n").cast("long").alias("n_bins"))


SIGMA_SCHEMA = T.StructType([
    T.StructField("slope", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("n_kept", T.IntegerType()),
    T.StructField("rounds", T.IntegerType()),
])


def sigma_clip_line(flux, k: float = 3.0, max_rounds: int = 10):
    """Iteratively clipped least-squares line of one spectrum.

    Returns (slope, intercept, n_kept, rounds).
    """
    y = np.asarray(flux, dtype=np.float64)
    x = np.arange(len(y), dtype=np.float64)
    keep = ~np.isnan(y)
    if keep.sum() < 3:
        return None, None, int(keep.sum()), 0

    def line(mask):
        xs, ys = x[mask], y[mask]
        mx, my = xs.mean(), ys.mean()
        slope = ((xs - mx) * (ys - my)).sum() / ((xs - mx) ** 2).sum()
        return slope, my - slope * mx

    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        slope, icpt = line(keep)
        resid = y - (icpt + slope * x)
        n = keep.sum()
        s = np.sqrt((resid[keep] ** 2).sum() / (n - 2)) if n > 2 else 0.0
        drop = keep & (np.abs(resid) > k * s)
        if not drop.any() or n - drop.sum() < 3:
            break
        keep = keep & ~drop
    slope, icpt = line(keep)
    return float(slope), float(icpt), int(keep.sum()), rounds


@F.pandas_udf(SIGMA_SCHEMA)
def _sigma_clip_udf(flux: pd.Series) -> pd.DataFrame:
    rows = [sigma_clip_line(f) for f in flux]
    return pd.DataFrame(rows, columns=["slope", "intercept", "n_kept", "rounds"])


def sigma_clipped_fit(arrays: DataFrame) -> DataFrame:
    """Line fit per image, repeatedly rejecting bins beyond three standard deviations."""
    return (arrays.select("night", "tag", _sigma_clip_udf("flux").alias("f"))
            .select("night", "tag", "f.slope", "f.intercept", "f.n_kept", "f.rounds"))


def bins_of(arrays: DataFrame, *extra: str) -> DataFrame:
    """Long (bin) rows of the non-NaN fluxes."""
    return (arrays.select("night", "tag", "target", *extra, F.posexplode("flux").alias("bin", "flux"))
            .where(~F.isnan("flux"))
            .withColumn("bin", F.col("bin").cast("int")))


def mean_per_bin(bins: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the flux per target and bin, from one row per image and bin."""
    return (bins.groupBy("target", "bin")
            .agg(F.count(F.lit(1)).alias("n_images"),
                 F.avg("flux").alias("mean_flux"),
                 F.stddev_samp("flux").alias("stddev_flux"))
            .withColumn("stddev_flux", F.when(F.col("n_images") >= 2, F.col("stddev_flux"))))


def target_coadd(arrays: DataFrame) -> DataFrame:
    """Mean and spread of each target's spectra, bin by bin."""
    return mean_per_bin(bins_of(arrays))


def approx_flux_median(arrays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median flux per target and bin with a rank error of at most n / accuracy."""
    return (bins_of(arrays).groupBy("target", "bin")
            .agg(F.count(F.lit(1)).alias("n_images"),
                 F.percentile_approx("flux", 0.5, accuracy).alias("median_flux")))


def approx_background_quantiles(good: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentiles of sky background pixels per night."""
    px = (good.select("night", F.explode(background_pixels()).alias("v"))
          .where(~F.isnan("v")))
    return (px.groupBy("night")
            .agg(F.count(F.lit(1)).alias("n_pixels"),
                 F.percentile_approx("v", [0.05, 0.5, 0.95], accuracy).alias("q"))
            .select("night", "n_pixels", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def saturated_windows(good: DataFrame, level: float = 60000.0) -> DataFrame:
    """Good images with aperture pixels at or above ``level`` (NaN ignored)."""
    ap = F.filter(aperture_pixels(), lambda v: ~F.isnan(v))
    hot = F.filter(ap, lambda v: v >= F.lit(level))
    return (good.select("night", "tag", F.size(hot).cast("long").alias("n_saturated"),
                        F.array_max(ap).alias("max_value"))
            .where(F.col("n_saturated") > 0))


def targets_without_reference(arrays: DataFrame, reference: DataFrame,
                              length: int = WINDOW_LENGTH) -> DataFrame:
    """Observed targets with reference bins that are missing, null or zero."""
    good_bins = (reference.where(F.col("ref_flux").isNotNull() & (F.col("ref_flux") != 0)
                                 & F.col("bin").between(0, length - 1))
                 .groupBy("target").agg(F.count_distinct("bin").alias("n_good")))
    seen = arrays.groupBy("target").agg(F.count(F.lit(1)).alias("n_images"))
    return (seen.join(good_bins, "target", "left")
            .select("target", "n_images",
                    (F.lit(length) - F.coalesce(F.col("n_good"), F.lit(0))).cast("long").alias("n_bad_bins"))
            .where(F.col("n_bad_bins") > 0))


def disperser_throughput(calibrated: DataFrame) -> DataFrame:
    """Mean calibrated ratio per disperser and bin."""
    ok = calibrated.where(F.col("disperser").isNotNull() & F.col("ratio").isNotNull()
                          & ~F.isnan("ratio"))
    return (ok.groupBy("disperser", "bin")
            .agg(F.count(F.lit(1)).alias("n_images"), F.avg("ratio").alias("mean_ratio")))


def nightly_extinction(calibrated: DataFrame) -> DataFrame:
    """Slope of -ln(ratio) against airmass per night, target and bin."""
    pts = (calibrated.where(F.col("ratio").isNotNull() & ~F.isnan("ratio") & (F.col("ratio") > 0)
                            & F.col("airmass").isNotNull())
           .select("night", "target", "bin", "airmass", (-F.ln("ratio")).alias("y")))
    return (pts.groupBy("night", "target", "bin")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.var_pop("airmass").alias("vx"),
                 F.regr_slope("y", "airmass").alias("extinction"),
                 F.regr_intercept("y", "airmass").alias("intercept"))
            .where((F.col("n_points") >= 3) & (F.col("vx") > 0))
            .select("night", "target", "bin", "n_points", "extinction", "intercept"))


def transmission_points(calibrated: DataFrame) -> DataFrame:
    """The calibrated bins that tell about the atmosphere, with y = -ln(ratio / exptime)."""
    # In Spark's order NaN is above infinity.
    finite = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    return (calibrated.where(finite("ratio") & finite("exptime") & F.col("airmass").isNotNull())
            .withColumn("y", -F.log(F.col("ratio") / F.col("exptime"))))


def site_transmission(calibrated: DataFrame) -> DataFrame:
    """The atmosphere's extinction and transmission per bin, from all targets and instrument setups.

    -ln(ratio / exptime) is fitted as one slope over airmass that all setups share, and an intercept for
    each setup (target, filter and disperser). Sums around each setup's own means give the slope in two
    aggregations, however many setups there are.
    """
    points = transmission_points(calibrated)
    setups = (points.groupBy("bin", "target", "filter", "disperser")
              .agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "airmass").alias("sxx"),
                   F.regr_sxy("y", "airmass").alias("sxy"),
                   (F.min("airmass") < F.max("airmass")).alias("spread")).where("spread"))
    slopes = setups.groupBy("bin").agg(F.sum("n").alias("n_images"), F.count(F.lit(1)).alias("n_setups"),
                                       (F.sum("sxy") / F.sum("sxx")).alias("extinction"))
    return slopes.withColumn("transmission", F.exp(-F.col("extinction")))


def spectrum_outliers(arrays: DataFrame, limit: float = 2.0) -> DataFrame:
    """Distance of each spectrum from its target's co-add, in units of the spread of each bin.

    The distance is the root mean square over the bins that can be compared; an outlier lies beyond ``limit``.
    """
    coadds = (target_coadd(arrays).groupBy("target")
              .agg(F.map_from_entries(F.collect_list(F.struct("bin", F.struct("mean_flux", "stddev_flux")))).alias("coadd")))
    if coadds.limit(MAX_REFERENCE_ROWS // WINDOW_LENGTH + 1).count() <= MAX_REFERENCE_ROWS // WINDOW_LENGTH:
        coadds = F.broadcast(coadds)  # one row for each target of the catalog

    def deviation(flux: Column, k: Column) -> Column:
        bin_of = F.try_element_at(F.col("coadd"), k)
        spread = bin_of["stddev_flux"]
        return F.when(~F.isnan(flux) & (spread > 0) & (spread < float("inf")), (flux - bin_of["mean_flux"]) / spread)

    compared = (arrays.join(coadds, "target", "left")
                .withColumn("d", F.filter(F.transform("flux", deviation), lambda d: d.isNotNull())))
    squares = F.aggregate("d", F.lit(0.0), lambda total, d: total + d * d)
    return (compared.select("night", "tag", "target", F.size("d").cast("long").alias("n_bins"), squares.alias("squares"))
            .withColumn("distance", F.sqrt(F.try_divide("squares", "n_bins"))).drop("squares")
            .withColumn("outlier", F.coalesce(F.col("distance") > limit, F.lit(False))))
