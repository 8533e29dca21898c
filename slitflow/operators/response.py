"""Absolute calibration of spectra: dated reference releases, instrument response and true fluxes.

Reference data is small next to the images. It is broadcast after its size is
checked, so the spectra are not shuffled until they are averaged per target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.operators.spectra import MAX_REFERENCE_ROWS, transmission_points


def calibrate_by_release(observed: DataFrame, releases: DataFrame) -> DataFrame:
    """Divide each spectrum bin by the reference release in force when the image was taken.

    ``observed`` has night, tag, target, date_obs and the flux array; ``releases`` has release,
    valid_from, target, bin and ref_flux. Each bin follows its own releases: one that leaves a bin
    out does not end an earlier one there, but a null or zero value does.
    """
    history = releases.groupBy("target", "bin").agg(
        F.sort_array(F.collect_set(F.struct("valid_from", "release", "ref_flux"))).alias("history"))
    per_target = history.groupBy("target").agg(F.map_from_entries(F.collect_list(F.struct("bin", "history"))).alias("bins"))
    if releases.limit(MAX_REFERENCE_ROWS + 1).count() <= MAX_REFERENCE_ROWS:
        per_target = F.broadcast(per_target)
    started = F.filter(F.try_element_at("bins", F.col("bin")), lambda r: r["valid_from"] <= F.col("date_obs"))
    rows = (observed.join(per_target, "target", "left")
            .select("night", "tag", "target", "date_obs", "bins", F.posexplode("flux").alias("bin", "flux"))
            .withColumn("in_force", F.try_element_at(started, F.lit(-1))))
    return rows.select("night", "tag", "target", "bin", "flux", F.col("in_force.release").alias("release"),
                       F.col("in_force.ref_flux").alias("ref_flux"),
                       F.try_divide("flux", F.col("in_force.ref_flux")).alias("ratio"))


def setup_response(calibrated: DataFrame, extinction: DataFrame) -> DataFrame:
    """Response of each setup (filter and disperser) per bin, with the atmosphere's share removed.

    ``extinction`` is the result of ``site_transmission``: one row per bin.
    """
    above = transmission_points(calibrated).join(F.broadcast(extinction.select("bin", "extinction")), "bin")
    return (above.groupBy("filter", "disperser", "bin", "extinction")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.exp(F.avg(F.col("extinction") * F.col("airmass") - F.col("y"))).alias("response")))


def true_spectra(calibrated: DataFrame, response: DataFrame) -> DataFrame:
    """Each image's flux per second above the atmosphere, in units of the reference spectra.

    Targets without a reference are included: they need only their setup's response.
    """
    if response.limit(MAX_REFERENCE_ROWS + 1).count() <= MAX_REFERENCE_ROWS:
        response = F.broadcast(response)
    known = response.select("bin", "extinction", "response", F.struct("filter", "disperser").alias("setup"))
    finite = ~F.isnan("flux") & (F.abs("flux") < float("inf"))
    rows = (calibrated.where(finite & (F.col("exptime") > 0) & F.col("airmass").isNotNull())
            .withColumn("setup", F.struct("filter", "disperser")))
    joined = rows.alias("r").join(known.alias("k"), (F.col("r.bin") == F.col("k.bin"))
                                  & F.col("r.setup").eqNullSafe(F.col("k.setup")))
    received = F.col("exptime") * F.col("response") * F.exp(-F.col("extinction") * F.col("airmass"))
    return joined.select("night", "tag", "target", "r.bin", F.try_divide("flux", received).alias("flux"))

