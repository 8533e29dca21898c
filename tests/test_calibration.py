"""Calibration, alignment, apertures, detector correction and lost images, against plain Python."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

import brute
from conftest import close
from slitflow import jobs
from slitflow.operators.alignment import best_shifts
from slitflow.operators.detector import median_runs, run_length
from slitflow.operators.frames import locate_spectrum
from slitflow.operators.response import calibrate_by_release


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def images(folder):
    return brute.outcomes(folder)


@pytest.fixture(scope="module")
def good(images):
    return {k: r for k, r in images.items() if r["status"] == "ok"}


def references(folder):
    out = defaultdict(dict)
    for r in brute.rows(folder, "reference_spectra"):
        out[r["target"]][r["bin"]] = r
    return out


def by_key(df, *keys):
    rows = df.collect()
    out = {tuple(r[k] for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return out


def pearson(x, y):
    if len(x) < 32 or min(x) == max(x) or min(y) == max(y):
        return None
    return statistics.correlation([v / max(map(abs, x)) for v in x], [v / max(y) for v in y])


def test_alignment_tries_every_shift(spark, folder, good):
    refs = references(folder)
    want = {}
    for (night, tag), r in good.items():
        ref, best = refs.get(r["target"], {}), None
        for s in sorted(range(-8, 9), key=lambda s: (abs(s), s)):
            pairs = [(r["flux"][b + s], line["ref_flux"]) for b, line in ref.items()
                     if 0 <= b + s < 64 and line["ref_flux"] is not None and 0 < line["ref_flux"] < math.inf
                     and math.isfinite(r["flux"][b + s])]
            c = pearson(*zip(*pairs)) if pairs else None
            if c is not None and (best is None or c > best[1] + 1e-12):
                best = s, c
        if best:
            for b, line in ref.items():
                at = b + best[0]
                want[night, tag, b] = (line["wavelength_nm"], *best, r["flux"][at] if 0 <= at < 64 else None)
    got = by_key(jobs.align_spectra_to_reference(spark, folder), "night", "tag", "bin")
    assert want and got.keys() == want.keys()
    for k, (wavelength, shift, correlation, flux) in want.items():
        assert (got[k]["wavelength_nm"], got[k]["shift"]) == (wavelength, shift)
        assert close(got[k]["correlation"], correlation) and close(got[k]["flux"], flux)


def test_shift_is_found_again_at_every_scale():
    r = np.random.default_rng(1)
    reference = np.exp(r.normal(size=(20, 80)))
    true = r.integers(-8, 9, 20)
    flux = np.stack([row[8 - s:72 - s] for row, s in zip(reference, true)])
    for scale in (1.0, 3e-200, 7e250):
        shift, correlation = best_shifts(flux * scale, reference, 8)
        assert (shift == true).all() and np.allclose(correlation, 1)
    assert np.isnan(best_shifts(np.ones((1, 64)), reference[:1], 8)[1]).all()


def test_each_bin_follows_its_own_releases(spark):
    t = lambda day: dt.datetime(2017, 6, day, tzinfo=dt.timezone.utc)
    releases = [(2, t(10), "a", 0, 4.0), (1, t(1), "a", 0, 2.0), (1, t(1), "a", 1, 2.0), (3, t(20), "a", 1, 0.0)]
    seen = [("n", str(k), target, [8.0, float("nan")], day) for k, (target, day) in enumerate(
        [("a", t(1)), ("a", t(15)), ("a", t(25)), ("a", dt.datetime(2017, 5, 1, tzinfo=dt.timezone.utc)), ("a", None), ("b", t(5))])]
    got = by_key(calibrate_by_release(
        spark.createDataFrame(seen, "night string, tag string, target string, flux array<double>, date_obs timestamp"),
        spark.createDataFrame(releases, "release int, valid_from timestamp, target string, bin int, ref_flux double")), "tag", "bin")
    assert len(got) == 12
    assert [(got[str(k), 0]["release"], got[str(k), 0]["ratio"]) for k in range(6)] == [
        (1, 4.0), (2, 2.0), (2, 2.0), (None, None), (None, None), (None, None)]
    assert [got[str(k), 1]["release"] for k in range(3)] == [1, 1, 3]
    assert math.isnan(got["1", 1]["ratio"]) and got["2", 1]["ratio"] is None


def header(record):
    kv = record["frame"]["kv"]
    return (brute.number(kv.get("EXPTIME")), brute.number(kv.get("AIRMASS")), kv.get("FILTER1"), kv.get("FILTER2"))


def test_true_fluxes_follow_from_setup_and_atmosphere(spark, folder, good):
    refs = references(folder)
    extinction = {r["bin"]: r["extinction"] for r in jobs.site_transmission_curve(spark, folder).collect()}
    learned, per_bin = defaultdict(list), defaultdict(list)
    for r in good.values():
        exptime, airmass, *setup = header(r)
        for b, flux in enumerate(r["flux"]):
            ref = refs.get(r["target"], {}).get(b, {}).get("ref_flux")
            if ref and exptime and exptime > 0 and airmass is not None and b in extinction and 0 < flux / ref < math.inf:
                learned[*setup, b].append(math.log(flux / ref / exptime) + extinction[b] * airmass)
    for r in good.values():
        exptime, airmass, *setup = header(r)
        for b, flux in enumerate(r["flux"]):
            if exptime and exptime > 0 and airmass is not None and (*setup, b) in learned and math.isfinite(flux):
                received = exptime * math.exp(statistics.fmean(learned[*setup, b]) - extinction[b] * airmass)
                per_bin[r["target"], b].append(flux / received)
    got = by_key(jobs.flux_calibrated_targets(spark, folder), "target", "bin")
    assert per_bin and got.keys() == per_bin.keys()
    for k, values in per_bin.items():
        assert got[k]["n_images"] == len(values) and close(got[k]["mean_flux"], statistics.fmean(values))
        assert close(got[k]["stddev_flux"], statistics.stdev(values) if len(values) > 1 else None, rel=1e-7)


def test_aperture_widths(spark, folder, good):
    measured = defaultdict(list)
    for r in good.values():
        x0, y0, frame = r["line"]["xpos"], r["line"]["ypos"], r["frame"]
        column = lambda b, rows: [brute.pixel(frame, y0 + d, x0 + b) for d in rows]
        sky = [column(b, (-4, -3, 3, 4)) for b in range(64)]
        known = [v for s in sky for v in s if math.isfinite(v)]
        if len(set(known)) < 2:
            continue
        for h in (0, 1, 2):
            flux = [sum(column(b, range(-h, h + 1))) - (2 * h + 1) * sum(sky[b]) / 4 for b in range(64)]
            flux = [f for f in flux if math.isfinite(f)]
            if flux:
                measured[r["line"]["disperser"], h].append(
                    statistics.median(flux) / (statistics.stdev(known) * math.sqrt(2 * h + 1)))
    got = by_key(jobs.compare_aperture_widths(spark, folder), "disperser", "half_width")
    assert got.keys() == measured.keys()
    medians = {k: statistics.median(v) for k, v in measured.items()}
    for (disperser, h), values in measured.items():
        row = got[disperser, h]
        assert row["n_images"] == len(values) and close(row["median_snr"], medians[disperser, h])
        best = max((medians[d, k], -k) for d, k in medians if d == disperser)
        assert row["best"] == (h == -best[1])


def middle(values):
    values = [v for v in values if math.isfinite(v)]
    return statistics.median(values) if values else math.nan


def test_flat_fielding(spark, folder, images, good):
    frames = {"bias": defaultdict(list), "flat": defaultdict(list)}
    for r in images.values():
        line = r["line"]
        kind = (line or {}).get("target") and line["target"].lower()
        if kind in frames and not line["skip"]:
            frame = brute.decode(r["raw"]["content"])
            if frame and frame["valid"]:
                frames[kind][frame["width"], frame["height"]].append(frame["values"])
    bias = {size: [middle(v) for v in zip(*stack)] for size, stack in frames["bias"].items()}
    flat = {}
    for size, stack in frames["flat"].items():
        scaled = []
        for values in stack:
            clean = [v - b for v, b in zip(values, bias.get(size, [0.0] * len(values)))]
            known = [v for v in clean if math.isfinite(v)]
            mean = statistics.fmean(known) if known else 0.0
            if mean > 0:
                scaled.append([v / mean for v in clean])
        if scaled:
            flat[size] = [middle(v) for v in zip(*scaled)]
    assert bias and flat
    got = by_key(jobs.extract_flat_fielded(spark, folder), "night", "tag", "bin")
    assert len(got) == 64 * len(good)
    for (night, tag), r in good.items():
        frame, x0, y0 = r["frame"], r["line"]["xpos"], r["line"]["ypos"]
        size = frame["width"], frame["height"]

        def clean(d, b):
            at = (y0 + d) * frame["width"] + x0 + b
            f = flat[size][at] if size in flat else 1.0
            v = frame["values"][at] - (bias[size][at] if size in bias else 0.0)
            return v / f if f > 0 else math.nan

        for b in range(64):
            want = sum(clean(d, b) for d in (-1, 0, 1)) - 3 * sum(clean(d, b) for d in (-4, -3, 3, 4)) / 4
            assert close(got[night, tag, b]["flux"], want, abs_=1e-5), (night, tag, b)


def test_medians_of_runs_use_finite_values(spark):
    rows = [(8, 1, 0, 0, v) for v in ([1.0, float("nan"), float("inf")], [3.0, float("nan"), 2.0], [9.0, float("nan"), 4.0])]
    got = median_runs(spark.createDataFrame(rows, "width int, height int, y int, run int, values array<double>")).first()
    assert got["values"][0] == 3.0 and math.isnan(got["values"][1]) and got["values"][2] == 3.0
    assert (run_length(0), run_length(100), run_length(160_000), run_length(10 ** 9)) == (1_024, 1_024, 100, 1)


def search(frame):
    """Slow search over all positions of a frame; None where no window fits."""
    w, h = frame["width"], frame["height"]
    best = None
    for y in range(4, h - 4):
        p = lambda d, x: brute.pixel(frame, y + d, x)
        row = [p(-1, x) + p(0, x) + p(1, x) - 3 * ((p(-4, x) + p(-3, x) + p(3, x) + p(4, x)) / 4) for x in range(w)]
        row = [v if math.isfinite(v) else 0.0 for v in row]
        for x in range(w - 63):
            median = statistics.median(row[x:x + 64])
            if best is None or median > best[0]:
                best = median, y, row
    if best is None:
        return None
    sums = [sum(best[2][x:x + 64]) for x in range(w - 63)]
    return sums.index(max(sums)), best[1]


def test_lost_images_are_found_by_header_and_pixels(spark, folder, images):
    catalog, want = brute.catalog(folder), {}
    for key, r in images.items():
        frame = brute.decode(r["raw"]["content"]) if r["status"] != "ok" else None
        line = r["line"] or {}
        if not frame or not frame["valid"] or line.get("skip"):
            continue
        target = catalog.get(brute.key(frame["kv"].get("OBJECT", "")))
        if target is None:
            continue
        x, y = line.get("xpos"), line.get("ypos")
        fits = (x is not None and y is not None and 0 <= x <= frame["width"] - 64 and 4 <= y <= frame["height"] - 5)
        at = (x, y) if fits else search(frame)
        if at:
            want[key] = (target, *at)
    rows = jobs.recover_lost_images(spark, folder).collect()
    assert want and {(r["night"], r["tag"]): (r["target"], r["xpos"], r["ypos"]) for r in rows} == want
    assert len(rows) == 64 * len(want)


def test_search_of_odd_frames():
    assert locate_spectrum(np.zeros((8, 100))) is None and locate_spectrum(np.zeros((9, 63))) is None
    assert locate_spectrum(np.full((12, 70), np.nan)) == (0, 4)
    r = np.random.default_rng(3)
    for _ in range(5):
        pixels = r.integers(-20, 20, (20, 90)).astype(float)
        pixels[r.integers(0, 20, 9), r.integers(0, 90, 9)] = np.nan
        frame = {"width": 90, "height": 20, "values": pixels.ravel().tolist()}
        assert locate_spectrum(pixels) == search(frame)
