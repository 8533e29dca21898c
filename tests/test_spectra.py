import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

import brute
from conftest import as_dicts, close
from slitflow import jobs


@pytest.fixture(scope="module")
def truth(sf01):
    return brute.outcomes(sf01)


@pytest.fixture(scope="module")
def good(truth):
    return {k: v for k, v in truth.items() if v["status"] == "ok"}


def test_line_fit(spark, sf01, good):
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.fit_spectra(spark, sf01))}
    assert set(got) == set(good)
    for k, rec in good.items():
        pts = [(b, f) for b, f in enumerate(rec["flux"]) if not math.isnan(f)]
        r = got[k]
        assert r["n_bins"] == len(pts)
        if len(pts) < 2:
            assert r["slope"] is None
            continue
        x, y = np.array(pts).T
        slope, icpt = np.polyfit(x, y, 1)
        assert close(r["slope"], slope, rel=1e-6, abs_=1e-6)
        assert close(r["intercept"], icpt, rel=1e-6, abs_=1e-4)
        ss_tot = ((y - y.mean()) ** 2).sum()
        if ss_tot == 0:
            assert r["r2"] is None
        else:
            r2 = 1 - ((y - (icpt + slope * x)) ** 2).sum() / ss_tot
            assert close(r["r2"], r2, rel=1e-6, abs_=1e-9)


def brute_clip(flux):
    x = [b for b, f in enumerate(flux) if not math.isnan(f)]
    if len(x) < 3:
        return None, None, len(x), 0

    def fit(keep):
        xs = np.array(keep, float)
        ys = np.array([flux[i] for i in keep])
        s, c = np.polyfit(xs, ys, 1)
        return s, c

    keep, rounds = x, 0
    while rounds < 10:
        rounds += 1
        s, c = fit(keep)
        res = {i: flux[i] - (c + s * i) for i in keep}
        sd = math.sqrt(sum(v * v for v in res.values()) / (len(keep) - 2))
        drop = [i for i in keep if abs(res[i]) > 3 * sd]
        if not drop or len(keep) - len(drop) < 3:
            break
        keep = [i for i in keep if i not in drop]
    s, c = fit(keep)
    return s, c, len(keep), rounds


def test_sigma_clipped_fit(spark, sf01, good):
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.sigma_clipped_fit(spark, sf01))}
    for k, rec in good.items():
        s, c, n, rounds = brute_clip(rec["flux"])
        r = got[k]
        assert (r["n_kept"], r["rounds"]) == (n, rounds)
        assert close(r["slope"], s, rel=1e-6, abs_=1e-6)


def test_calibration_and_coadd(spark, sf01, good):
    ref = {(r["target"], r["bin"]): r for r in brute.rows(sf01, "reference_spectra")}
    got = as_dicts(jobs.calibrate_spectra(spark, sf01))
    assert len(got) == 64 * len(good)
    for r in got:
        flux = good[(r["night"], r["tag"])]["flux"][r["bin"]]
        assert close(r["flux"], flux)
        m = ref.get((r["target"], r["bin"]))
        rf = m["ref_flux"] if m else None
        assert r["ref_flux"] == rf
        if rf is None or rf == 0:
            assert r["ratio"] is None
        else:
            assert close(r["ratio"], flux / rf)
    groups = defaultdict(list)
    for rec in good.values():
        for b, f in enumerate(rec["flux"]):
            if not math.isnan(f):
                groups[(rec["target"], b)].append(f)
    co = {(r["target"], r["bin"]): r for r in as_dicts(jobs.target_coadd(spark, sf01))}
    assert set(co) == set(groups)
    for k, vals in groups.items():
        assert co[k]["n_images"] == len(vals)
        assert close(co[k]["mean_flux"], statistics.fmean(vals), rel=1e-9, abs_=1e-6)
        if len(vals) < 2:
            assert co[k]["stddev_flux"] is None
        else:
            assert close(co[k]["stddev_flux"], statistics.stdev(vals), rel=1e-6, abs_=1e-6)


def within_rank(value, values, q):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= tol


def test_approx_median_rank_bound(spark, sf01, good):
    groups = defaultdict(list)
    for rec in good.values():
        for b, f in enumerate(rec["flux"]):
            if not math.isnan(f):
                groups[(rec["target"], b)].append(f)
    got = as_dicts(jobs.approx_flux_median(spark, sf01))
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["target"], r["bin"])]
        assert r["n_images"] == len(vals)
        assert within_rank(r["median_flux"], vals, 0.5)


def test_background_quantiles_and_saturation(spark, sf01, good):
    per_night = defaultdict(list)
    sat = {}
    for (night, tag), rec in good.items():
        f, x0, y0 = rec["frame"], rec["line"]["xpos"], rec["line"]["ypos"]
        for dy in (-4, -3, 3, 4):
            for b in range(64):
                v = brute.pixel(f, y0 + dy, x0 + b)
                if not math.isnan(v):
                    per_night[night].append(v)
        ap = [brute.pixel(f, y0 + dy, x0 + b) for dy in (-1, 0, 1) for b in range(64)]
        ap = [v for v in ap if not math.isnan(v)]
        hot = [v for v in ap if v >= 60000]
        if hot:
            sat[(night, tag)] = (len(hot), max(ap))
    got = as_dicts(jobs.approx_background_quantiles(spark, sf01))
    assert {r["night"] for r in got} == set(per_night)
    for r in got:
        vals = per_night[r["night"]]
        assert r["n_pixels"] == len(vals)
        for q, c in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert within_rank(r[c], vals, q)
        assert r["p05"] <= r["p50"] <= r["p95"]
    got_sat = {(r["night"], r["tag"]): (r["n_saturated"], r["max_value"])
               for r in as_dicts(jobs.saturated_windows(spark, sf01))}
    assert got_sat == sat


def test_pixel_statistics(spark, sf01):
    raw = brute.rows(sf01, "raw_frames")
    want = {}
    for k, r in brute.campaign(raw).items():
        f = brute.decode(r["content"])
        if f and f["valid"]:
            vals = [v for v in f["values"] if not math.isnan(v)]
            want[k] = (len(f["values"]), len(f["values"]) - len(vals),
                       min(vals) if vals else None, statistics.median(vals) if vals else None)
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.frame_pixel_statistics(spark, sf01))}
    assert set(got) == set(want)
    for k, (n, nn, mn, med) in want.items():
        assert (got[k]["n_pixels"], got[k]["n_nan"]) == (n, nn)
        assert close(got[k]["min_value"], mn) and close(got[k]["median_value"], med)


def test_headers_and_observation_log(spark, sf01):
    raw = brute.rows(sf01, "raw_frames")
    want_cards = {}
    want_obj = {}
    for (night, tag), r in brute.campaign(raw).items():
        f = brute.decode(r["content"])
        if f is None:
            continue
        for no, c in enumerate(f["cards"]):
            v = brute.value_of(c)
            if v is not None:
                want_cards[(night, tag, no)] = (c[:8].rstrip(), v)
        want_obj[(night, tag)] = f["kv"].get("OBJECT")
    got = {(r["night"], r["tag"], r["card_no"]): (r["keyword"], r["value"])
           for r in as_dicts(jobs.frame_headers(spark, sf01))}
    assert got == want_cards
    log = {(r["night"], r["tag"]): r["object"] for r in as_dicts(jobs.frame_observation_log(spark, sf01))}
    assert log == want_obj


def test_trace_refinement_matches_loop(spark, sf01, good):
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.refine_trace_positions(spark, sf01))}
    assert set(got) == set(good)
    for k, rec in good.items():
        f, x0, y = rec["frame"], rec["line"]["xpos"], rec["line"]["ypos"]
        cen, rounds = None, 0
        while rounds < 10:
            rounds += 1
            sw = swr = 0.0
            for b in range(64):
                col = [brute.pixel(f, yy, x0 + b) for yy in range(y - 4, y + 5)]
                if any(math.isnan(v) for v in col):
                    continue
                bg = (col[0] + col[1] + col[7] + col[8]) / 4
                for i, yy in enumerate(range(y - 2, y + 3)):
                    w = max(col[i + 2] - bg, 0.0)
                    sw += w
                    swr += w * yy
            if sw == 0:
                cen = None
                break
            cen = swr / sw
            nxt = math.floor(cen + 0.5)
            if nxt - 4 < 0 or nxt + 4 > f["height"] - 1 or nxt == y:
                break
            y = nxt
        r = got[k]
        assert (r["refined_ypos"], r["rounds"]) == (y, rounds)
        assert close(r["centroid"], cen, rel=1e-9, abs_=1e-9)


def test_target_check(spark, sf01, good):
    shapes = {}
    for k, rec in good.items():
        fl = rec["flux"]
        if any(math.isnan(v) for v in fl):
            continue
        m = sum(fl) / 64
        if m > 0:
            shapes[k] = (rec["target"], np.array(fl) / m)
    by_t = defaultdict(list)
    for t, s in shapes.values():
        by_t[t].append(s)
    cents = {t: np.mean(v, axis=0) for t, v in by_t.items() if len(v) >= 3}
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.target_check_by_spectrum(spark, sf01))}
    assert set(got) == set(shapes)
    for k, (t, s) in shapes.items():
        d = {c: float(np.sqrt(((s - v) ** 2).sum())) for c, v in cents.items()}
        best = min(sorted(d), key=lambda c: d[c])
        assert got[k]["predicted_target"] == best
        assert close(got[k]["distance"], d[best], rel=1e-9, abs_=1e-9)
        assert got[k]["agrees"] == (best == t)
