"""Reports over the whole season, and medians of large groups, against plain Python."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import as_dicts, close
from slitflow import jobs
from slitflow.functions.quantiles import exact_median
from slitflow.operators import outcomes as oc
from slitflow.operators import spectra as sp
from slitflow.operators.resolve import target_catalog_coverage


@pytest.mark.parametrize("limit", [5, 400, 50_000])
def test_exact_median_whatever_the_group_size(spark, limit):
    r = np.random.default_rng(4)
    groups = {"even": r.normal(size=4_000), "odd": r.integers(0, 50, 3_001), "same": np.full(2_000, 7.0),
              "two": np.repeat([1.0, 2.0], 1_500), "one": np.array([3.5]), "heavy": np.append(np.zeros(2_999), r.normal(size=900))}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("even", None), ("none", None)]
    got = exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", sorted_values=limit).collect()
    assert {r["k"]: (r["n"], r["median"]) for r in got} == {k: (len(v), statistics.median(v.tolist())) for k, v in groups.items()}


def test_shared_slope_equals_a_direct_least_squares_fit(spark):
    r = np.random.default_rng(8)
    rows = []
    for b in (0, 1):
        for setup in range(7):
            for _ in range(1 if setup == 6 else 5):
                x = float(r.uniform(1, 2))
                ratio = math.exp(-0.2 * (b + 1) * x + setup + r.normal() * 0.01) * 30
                rows.append((b, f"t{setup % 3}", None if setup % 2 else "f", f"d{setup}", 30.0, x, ratio))
    odd = [(0, "t0", "f", "d0", *v) for v in [(30.0, 1.5, None), (30.0, None, 1.0), (0.0, 1.5, 1.0), (30.0, 1.5, -1.0),
                                              (30.0, 1.5, float("nan")), (30.0, 1.5, float("inf")), (None, 1.5, 1.0)]]
    odd += [(9, "t0", "f", "d", 30.0, 1.5, 2.0), (9, "t0", "f", "d", 30.0, 1.5, 3.0)]  # no slope without a second airmass
    got = {r["bin"]: r for r in sp.site_transmission(spark.createDataFrame(
        rows + odd, "bin int, target string, filter string, disperser string, exptime double, airmass double, ratio double")).collect()}
    assert set(got) == {0, 1}
    for b in (0, 1):
        points = [p for p in rows if p[0] == b and p[3] != "d6"]
        design = np.array([[p[5], *(p[3] == f"d{s}" for s in range(6))] for p in points], float)
        slope = np.linalg.lstsq(design, np.array([-math.log(p[6] / p[4]) for p in points]), rcond=None)[0][0]
        assert close(got[b]["extinction"], slope) and close(got[b]["transmission"], math.exp(-slope))
        assert (got[b]["n_images"], got[b]["n_setups"]) == (30, 6)


def test_outliers_by_distance_from_the_coadd(spark):
    r = np.random.default_rng(2)
    flux = {f"{i}.fits": r.normal(size=64) + (9 if i == 3 else 0) for i in range(12)}
    flux["4.fits"][:10] = np.nan
    flux["alone.fits"] = r.normal(size=64)
    target = lambda tag: "b" if tag == "alone.fits" else "a"
    rows = [("20170601", tag, target(tag), f.tolist()) for tag, f in flux.items()]
    got = {r["tag"]: r for r in sp.spectrum_outliers(spark.createDataFrame(
        rows, "night string, tag string, target string, flux array<double>"), 2.0).collect()}
    all_a = np.array([f for tag, f in flux.items() if target(tag) == "a"])
    mean, spread = np.nanmean(all_a, axis=0), np.nanstd(all_a, axis=0, ddof=1)
    for tag, f in flux.items():
        if target(tag) == "b":
            assert (got[tag]["n_bins"], got[tag]["distance"], got[tag]["outlier"]) == (0, None, False)
            continue
        d = (f - mean) / spread
        assert got[tag]["n_bins"] == (~np.isnan(d)).sum()
        assert close(got[tag]["distance"], float(np.sqrt(np.nanmean(d ** 2))))
        assert got[tag]["outlier"] == (tag == "3.fits")


def test_weekly_summary(spark):
    seeing = [1.5, None, 0.5, 2.5, 9.0]
    rows = [("20170604", "ok", 1.0), ("20170605", "skipped", 5.0), ("20170611", "ok", 2.0), ("20170606", "index_error", 4.0),
            ("20170619", "skipped", 1.0), ("20170231", "ok", 3.0)] + [("99999999", "remote_error", s) for s in seeing]
    got = {r["week_start"]: tuple(r)[1:] for r in oc.weekly_run_summary(spark.createDataFrame(
        rows, "night string, status string, log_seeing double")).collect()}
    assert got == {
        dt.date(2017, 5, 29): (1, 1, 1, 1, 0, 0, 0, 1.0, 1.0),
        dt.date(2017, 6, 5): (3, 3, 2, 1, 1, 0, 0, 0.5, 3.0),
        dt.date(2017, 6, 19): (1, 1, 0, 0, 0, 0, 0, None, None),
        None: (2, 6, 6, 1, 0, 0, 5, 1 / 6, 2.5)}


def test_catalog_coverage_counts_every_object(spark):
    seen = spark.createDataFrame(
        [("A", "20170601", "ok", 1.5), ("A", "20170601", "ok", 1.1), ("A", "20170602", "value_error", 1.0), ("B", "20170601", "index_error", 2.0)],
        "catalog_target string, night string, status string, log_airmass double")
    got = target_catalog_coverage(spark.createDataFrame([("A",), ("B",), ("C",)], "target string"), seen)
    assert sorted(map(tuple, got.collect())) == [("A", 2, 2, 1.1, 1.5), ("B", 1, 0, None, None), ("C", 0, 0, None, None)]


def test_season_reports_agree_with_the_run(spark, sf01):
    run = jobs.campaign_run_summary(spark, sf01).first().asDict()
    weeks = jobs.campaign_summary_trend(spark, sf01).agg(*(F.sum(c).alias(c) for c in run)).first().asDict()
    assert weeks == run
    assert jobs.target_catalog_coverage(spark, sf01).agg(F.sum("n_good")).first()[0] == run["n_good"]
    assert jobs.spectrum_outliers(spark, sf01).count() == run["n_good"]
    curve = as_dicts(jobs.site_transmission_curve(spark, sf01))
    assert curve and all(close(r["transmission"], math.exp(-r["extinction"])) and r["n_setups"] <= r["n_images"] for r in curve)
