
import pytest
from pyspark.sql import functions as F

import brute
from conftest import as_dicts, close
from slitflow import jobs
from slitflow.operators import outcomes as oc
from slitflow.plans import campaign as cp
from slitflow.sources import tables as src

FOLDERS = ["sf01", "sf1"]


@pytest.fixture(scope="module")
def expected(request):
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = brute.outcomes(folder)
        return cache[folder]
    return get


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_of_every_image(spark, request, expected, folder):
    d = request.getfixturevalue(folder)
    want = expected(d)
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.extract_campaign(spark, d))}
    assert set(got) == set(want)
    for k, rec in want.items():
        assert got[k]["status"] == rec["status"], k
        err = oc.ERROR_NAMES.get(rec["status"])
        assert got[k]["error"] == err
        assert got[k]["label"] == (rec["path"] if err is None else f"{rec['path']}_{err}_BAD")


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_and_invariants(spark, request, expected, folder):
    d = request.getfixturevalue(folder)
    want = brute.summary(list(expected(d).values()))
    got = as_dicts(jobs.campaign_run_summary(spark, d))
    assert got == [want]
    assert want["n_found"] >= want["n_processed"]
    assert want["n_processed"] == want["n_good"] + want["n_index"] + want["n_value"] + want["n_remote"]
    nightly = as_dicts(jobs.nightly_run_summary(spark, d))
    for c in want:
        assert sum(r[c] for r in nightly) == want[c]
    per_night = brute.by_night(expected(d))
    for r in nightly:
        assert {c: r[c] for c in want} == brute.summary(per_night[r["night"]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_spectra_equal_box_extraction(spark, request, expected, folder):
    d = request.getfixturevalue(folder)
    want = {k: v for k, v in expected(d).items() if v["status"] == "ok"}
    got = as_dicts(jobs.spectra_as_arrays(spark, d))
    assert {(r["night"], r["tag"]) for r in got} == set(want)
    for r in got:
        rec = want[(r["night"], r["tag"])]
        assert r["target"] == rec["target"]
        assert len(r["flux"]) == 64
        for a, b in zip(r["flux"], rec["flux"]):
            assert close(a, b)
    long = jobs.extract_spectra(spark, d)
    assert long.count() == 64 * len(want)


def test_result_independent_of_partitioning(spark, sf01):
    raw = src.read_raw_frames(spark, sf01)
    log = src.read_logbook_text(spark, sf01)
    targets = src.read_targets(spark, sf01)
    a = cp.outcomes_of(cp.image_outcomes(raw, log, targets))
    b = cp.outcomes_of(cp.image_outcomes(raw.repartition(7).orderBy(F.rand(3)), log.repartition(3), targets))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_failure_report_and_status_filter(spark, sf01, expected):
    want = expected(sf01)
    failed = {(r["night"], r["tag"]) for r in as_dicts(jobs.failure_report(spark, sf01))}
    assert failed == {k for k, v in want.items() if v["status"] in oc.ERROR_NAMES}
    ok = {(r["night"], r["tag"]) for r in as_dicts(jobs.images_with_status(spark, sf01, "ok"))}
    assert ok == {k for k, v in want.items() if v["status"] == "ok"}
    with pytest.raises(ValueError):
        jobs.images_with_status(spark, sf01, "bad")


def test_conflicting_logbook_fails_the_job(spark, sf01):
    log = src.read_logbook_text(spark, sf01)
    one = log.limit(1)
    clash = one.withColumn("comment", F.lit("a different note"))
    with pytest.raises(Exception, match="conflicting logbook lines"):
        jobs.lb.read_logbook(log.unionByName(clash)).collect()


def test_name_with_bad_marker_stays_ok(spark):
    lab = spark.range(1).select(
        oc.label_column(F.lit("/a/x_ValueError_BAD.fits"), F.lit(None).cast("string")).alias("l"))
    assert lab.first()["l"] == "/a/x_ValueError_BAD.fits"


def test_odd_tables_have_a_conflicting_logbook_line(spark, odd):
    with pytest.raises(Exception, match="conflicting logbook lines"):
        jobs.extract_campaign(spark, odd)
    with pytest.raises(Exception, match="conflicting logbook lines"):
        jobs.read_logbook(spark, odd).collect()
    rep = {r["tag"]: r for r in as_dicts(jobs.repeated_logbook_lines(spark, odd))}
    assert rep["reduc_20170620_0000086.fits"]["conflicting"] is True


def test_params_and_resolution(spark, sf1, expected):
    odd = sf1
    want = expected(odd)
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.image_params(spark, odd))}
    for k, rec in want.items():
        line = rec["line"]
        usable = rec["status"] != "skipped"
        assert got[k]["usable"] == usable
        if usable:
            assert (got[k]["target"], got[k]["xpos"], got[k]["ypos"]) == (line["target"], line["xpos"], line["ypos"])
        else:
            assert got[k]["target"] is None and got[k]["xpos"] is None
    res = {(r["night"], r["tag"]): r for r in as_dicts(jobs.resolve_targets(spark, odd))}
    cat = brute.catalog(odd)
    for k, r in res.items():
        assert r["catalog_target"] == cat.get(brute.key(r["target"]))
        assert r["resolved"] == (r["catalog_target"] is not None)
