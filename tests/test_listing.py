import datetime as dt

import pytest

import brute
from conftest import as_dicts
from slitflow import jobs
from slitflow.operators import listing
from slitflow.schemas import RAW_FRAMES

FOLDERS = ["sf01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_list_campaign_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {(r["night"], r["tag"]): r for r in as_dicts(jobs.list_campaign(spark, d))}
    want = brute.campaign(brute.rows(d, "raw_frames"))
    assert set(got) == set(want)
    for k, r in want.items():
        assert got[k]["path"] == r["path"]
        assert got[k]["length"] == r["length"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_path_is_listed_or_ignored(spark, request, folder):
    d = request.getfixturevalue(folder)
    listed = {r["path"] for r in as_dicts(jobs.list_campaign(spark, d))}
    ignored = {r["path"]: r["reason"] for r in as_dicts(jobs.ignored_paths(spark, d))}
    newest = brute.newest_versions(brute.rows(d, "raw_frames"))
    assert not listed & set(ignored)
    assert listed | set(ignored) == set(newest)
    for p, reason in ignored.items():
        assert reason == brute.reason(p, newest[p]["length"])


def test_latest_versions_counts(spark, odd):
    got = {r["path"]: r for r in as_dicts(jobs.latest_frame_versions(spark, odd))}
    raw = brute.rows(odd, "raw_frames")
    for p in got:
        mine = [r for r in raw if r["path"] == p]
        assert got[p]["n_deliveries"] == len(mine)
        assert got[p]["n_versions"] == len({r["modification_time"] for r in mine})


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_FRAMES)


def test_listing_edge_cases(spark):
    t0 = dt.datetime(2017, 6, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2017, 6, 2, tzinfo=dt.timezone.utc)
    root = "hdfs://x/c"
    # Made-up delivery records for the test, one per listing rule.
    rows = [
        (f"{root}/20170601/a b.fits", t0, 3, b"abc"),          # space kept
        (f"{root}/20170601/a b.fits", t0, 3, b"abc"),          # exact repeat
        (f"{root}/20170601/gone.fits", t0, 3, b"abc"),
        (f"{root}/20170601/gone.fits", t1, 0, b""),            # newest is empty
        (f"{root}/20170601/_hidden.fits", t0, 3, b"abc"),
        (f"{root}/20170601/x.FITS", t0, 3, b"abc"),
        (f"{root}/20170601/x.fits.bak", t0, 3, b"abc"),
        (f"{root}/top.fits", t0, 3, b"abc"),
        (f"{root}/20170601/raw/deep.fits", t0, 3, b"abc"),
        (f"{root}/2017061/short.fits", t0, 3, b"abc"),
        (f"{root}/20170602/a b.fits", t1, 4, b"abcd"),         # same name, other night
    ]
    raw = _raw(spark, rows)
    listed = {(r["night"], r["tag"]) for r in as_dicts(listing.list_campaign(raw, root))}
    assert listed == {("20170601", "a b.fits"), ("20170602", "a b.fits")}
    reasons = {r["path"].rsplit("/", 2)[-1]: r["reason"] for r in as_dicts(listing.ignored_paths(raw, root))}
    assert reasons["gone.fits"] == "empty"
    assert reasons["_hidden.fits"] == "hidden"
    assert reasons["x.FITS"] == "not_fits"
    assert reasons["x.fits.bak"] == "not_fits"
    assert {r["path"] for r in as_dicts(listing.ignored_paths(raw, root))
            if r["reason"] == "wrong_place"} == {f"{root}/top.fits", f"{root}/20170601/raw/deep.fits",
                                                 f"{root}/2017061/short.fits"}
    several = as_dicts(listing.tags_in_several_nights(listing.list_campaign(raw, root)))
    assert several == [{"tag": "a b.fits", "n_nights": 2, "nights": ["20170601", "20170602"]}]


def test_listing_never_reads_content(spark, sf01):
    plan = jobs.list_campaign(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]
