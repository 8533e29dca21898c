import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute
from conftest import as_dicts, close
from slitflow import jobs
from slitflow.functions.quantiles import exact_median


@pytest.fixture(scope="module")
def truth(sf1):
    return brute.outcomes(sf1)


def test_outcome_reports(spark, sf1, truth):
    cat = brute.catalog(sf1)
    by_target, by_pair, by_night = defaultdict(Counter), defaultdict(Counter), defaultdict(list)
    for (night, tag), rec in truth.items():
        if rec["status"] == "skipped":
            continue
        line = rec["line"]
        match = cat.get(brute.key(line["target"]))
        by_target[match or brute.key(line["target"])][rec["status"]] += 1
        by_pair[(line["filter"], line["disperser"])][rec["status"]] += 1
        by_night[night].append(rec)
    got = {r["target_key"]: r for r in as_dicts(jobs.outcomes_by_target(spark, sf1))}
    assert set(got) == set(by_target)
    for k, c in by_target.items():
        assert (got[k]["n_processed"], got[k]["n_ok"], got[k]["n_value"], got[k]["n_remote"], got[k]["n_index"]) == \
            (sum(c.values()), c["ok"], c["value_error"], c["remote_error"], c["index_error"])
    pairs = {(r["filter"], r["disperser"]): (r["n_processed"], r["n_ok"])
             for r in as_dicts(jobs.outcomes_by_disperser(spark, sf1))}
    assert pairs == {k: (sum(c.values()), c["ok"]) for k, c in by_pair.items()}
    nights = {r["night"]: r for r in as_dicts(jobs.night_conditions_vs_outcomes(spark, sf1))}
    assert set(nights) == set(by_night)
    for n, recs in by_night.items():
        seeing = [r["line"]["seeing"] for r in recs if r["line"]["seeing"] is not None]
        assert close(nights[n]["ok_fraction"], sum(r["status"] == "ok" for r in recs) / len(recs))
        assert close(nights[n]["mean_seeing"], statistics.fmean(seeing) if seeing else None)


def test_throughput_and_extinction(spark, sf1, truth):
    ref = {(r["target"], r["bin"]): r["ref_flux"] for r in brute.rows(sf1, "reference_spectra")}
    thr, ext = defaultdict(list), defaultdict(list)
    for (night, tag), rec in truth.items():
        if rec["status"] != "ok":
            continue
        line = rec["line"]
        for b, f in enumerate(rec["flux"]):
            rf = ref.get((rec["target"], b))
            if rf is None or rf == 0:
                continue
            ratio = f / rf
            if math.isnan(ratio):
                continue
            if line["disperser"] is not None:
                thr[(line["disperser"], b)].append(ratio)
            if ratio > 0 and line["airmass"] is not None:
                ext[(night, rec["target"], b)].append((line["airmass"], -math.log(ratio)))
    got = {(r["disperser"], r["bin"]): r for r in as_dicts(jobs.disperser_throughput(spark, sf1))}
    assert set(got) == set(thr)
    for k, v in thr.items():
        assert got[k]["n_images"] == len(v) and close(got[k]["mean_ratio"], statistics.fmean(v))
    want = {k: v for k, v in ext.items() if len(v) >= 3 and len({a for a, _ in v}) >= 2}
    got = {(r["night"], r["target"], r["bin"]): r for r in as_dicts(jobs.nightly_extinction(spark, sf1))}
    assert set(got) == set(want)
    for k, pts in want.items():
        x, y = np.array(pts).T
        s, c = np.polyfit(x, y, 1)
        assert close(got[k]["extinction"], s, rel=1e-6, abs_=1e-6)
        assert close(got[k]["intercept"], c, rel=1e-6, abs_=1e-6)


def test_exact_median_handles_ties_and_hot_groups(spark):
    rows = [("hot", float(v % 7)) for v in range(5001)] + [("a", 1.0), ("a", 4.0)] + [("b", 2.5)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["n"], r["median"]) for r in exact_median(df, ["k"], "v").collect()}
    for k in ("hot", "a", "b"):
        vals = [v for kk, v in rows if kk == k]
        assert got[k] == (len(vals), statistics.median(vals))


def test_latency_and_exposure(spark, sf1):
    raw = brute.rows(sf1, "raw_frames")
    first = {}
    for r in raw:
        first[r["path"]] = min(first.get(r["path"], r["modification_time"]), r["modification_time"])
    lat, exp = defaultdict(list), defaultdict(list)
    import datetime as dt
    for (night, tag), r in brute.campaign(raw).items():
        f = brute.decode(r["content"])
        if f is None:
            continue
        d = f["kv"].get("DATE-OBS")
        e = brute.number(f["kv"].get("EXPTIME"))
        exp[night].append(e)
        try:
            start = dt.datetime.fromisoformat(d).replace(tzinfo=dt.timezone.utc) if d and "T" in d else None
        except ValueError:
            start = None
        if start is not None:
            lat[night].append((first[r["path"]] - start).total_seconds())
    got = {r["night"]: r for r in as_dicts(jobs.delivery_latency_by_night(spark, sf1))}
    assert set(got) == set(lat)
    for n, v in lat.items():
        assert got[n]["n_images"] == len(v)
        assert close(got[n]["median_latency_s"], statistics.median(v), rel=1e-9, abs_=1e-3)
        assert close(got[n]["min_latency_s"], min(v), rel=1e-9, abs_=1e-3)
    ex = {r["night"]: r for r in as_dicts(jobs.night_exposure_time(spark, sf1))}
    for n, v in exp.items():
        assert ex[n]["n_images"] == len(v)
        assert close(ex[n]["total_exptime"], sum(x for x in v if x is not None))


def test_targets_without_reference(spark, sf1, truth):
    ref = {}
    for r in brute.rows(sf1, "reference_spectra"):
        ref[(r["target"], r["bin"])] = r["ref_flux"]
    imgs = Counter(rec["target"] for rec in truth.values() if rec["status"] == "ok")
    want = {}
    for t, n in imgs.items():
        bad = sum(1 for b in range(64) if ref.get((t, b)) in (None, 0))
        if bad:
            want[t] = (n, bad)
    got = {r["target"]: (r["n_images"], r["n_bad_bins"]) for r in as_dicts(jobs.targets_without_reference(spark, sf1))}
    assert got == want


def test_status_changes_since_ledger(spark, sf1, truth):
    latest = {}
    for r in brute.rows(sf1, "run_ledger"):
        if r["status"] is None:
            continue
        k = (r["finished_at"], r["attempt_id"])
        if r["path"] not in latest or k > latest[r["path"]][0]:
            latest[r["path"]] = (k, r)
    want = {}
    for key, rec in truth.items():
        hit = latest.get(rec["path"])
        if hit and hit[1]["status"] != rec["status"]:
            want[key] = (hit[1]["status"], rec["status"],
                         hit[1]["modification_time"] == rec["raw"]["modification_time"])
    got = {(r["night"], r["tag"]): (r["old_status"], r["new_status"], r["same_version"])
           for r in as_dicts(jobs.status_changes_since_ledger(spark, sf1))}
    assert got == want


def test_logbook_header_mismatch(spark, sf1):
    log = brute.logbook(sf1)
    want = set()
    for (night, tag), r in brute.campaign(brute.rows(sf1, "raw_frames")).items():
        f = brute.decode(r["content"])
        line = log.get(tag)
        if f is None or line is None:
            continue
        kv, text = f["kv"], line["text"]
        obj = kv.get("OBJECT")
        if obj is not None and line["target"] is not None and brute.key(obj) != brute.key(line["target"]):
            want.add((night, tag, "target", obj, text["target"]))
        he, le = brute.number(kv.get("EXPTIME")), line["exptime"]
        if he is not None and le is not None and abs(he - le) > 1e-6:
            want.add((night, tag, "exptime", kv.get("EXPTIME"), text["exptime"]))
        ha, la = brute.number(kv.get("AIRMASS")), line["airmass"]
        if ha is not None and la is not None and abs(ha - la) > 1e-4:
            want.add((night, tag, "airmass", kv.get("AIRMASS"), text["airmass"]))
    got = {tuple(r) for r in jobs.logbook_header_mismatch(spark, sf1).collect()}
    assert got == want
    assert want
