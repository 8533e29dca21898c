import datetime as dt
import os

from pyspark.sql import functions as F

import brute
from conftest import as_dicts
from slitflow import jobs, schemas
from slitflow.plans import runs
from slitflow.sinks.tables import read_by_night
from slitflow.sources import tables as src


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_campaign_run_writes_and_reruns_idempotently(spark, sf01, scratch):
    first = rows_of(jobs.extract_campaign(spark, sf01, out_dir=scratch))
    again = rows_of(jobs.extract_campaign(spark, sf01, out_dir=scratch))
    assert first == again
    spectra = runs.read_spectra(spark, scratch)
    assert spectra.count() == 64 * sum(1 for r in first if r[3] == "ok")
    assert spectra.schema["night"].dataType.simpleString() == "string"
    assert rows_of(spectra) == rows_of(jobs.extract_spectra(spark, sf01))
    assert os.path.isdir(os.path.join(scratch, "spectra", "night=20170605"))


def test_selected_nights_replace_only_those_nights(spark, sf01, scratch):
    jobs.extract_campaign(spark, sf01, out_dir=scratch)
    before = rows_of(runs.read_outcomes(spark, scratch))
    nights = ["20170605", "20170606", "19990101"]
    sel = rows_of(jobs.extract_selected_nights(spark, sf01, nights=tuple(nights), out_dir=scratch))
    assert sel == [r for r in before if r[0] in nights]
    after = runs.read_outcomes(spark, scratch)
    assert rows_of(after) == before


def test_selected_night_loses_spectra_of_images_that_now_fail(spark, sf01, scratch):
    raw, log, targets = (src.read_raw_frames(spark, sf01), src.read_logbook_text(spark, sf01),
                         src.read_targets(spark, sf01))
    runs.run_campaign(spark, raw, log, targets, scratch)
    night = runs.read_spectra(spark, scratch).select("night").first()["night"]
    runs.run_nights(spark, raw, log, targets.limit(0), scratch, [night])
    left = runs.read_spectra(spark, scratch)
    assert left.where(F.col("night") == night).count() == 0
    assert left.where(F.col("night") != night).count() > 0


def test_resume_processes_only_unfinished_images(spark, sf01, scratch):
    ledger = brute.rows(sf01, "run_ledger")
    images = {r["path"]: r["modification_time"] for r in brute.campaign(brute.rows(sf01, "raw_frames")).values()}
    done = {r["path"] for r in ledger
            if r["status"] is not None and images.get(r["path"]) == r["modification_time"]}
    first = as_dicts(jobs.resume_after_stop(spark, sf01, out_dir=scratch))
    assert {r["path"] for r in first} == set(images) - done
    assert jobs.resume_after_stop(spark, sf01, out_dir=scratch).count() == 0


def test_since_selects_changed_images(spark, sf01, scratch):
    since = "2017-06-20 00:00:00"
    cut = dt.datetime(2017, 6, 20, tzinfo=dt.timezone.utc)
    images = brute.campaign(brute.rows(sf01, "raw_frames"))
    got = {(r["night"], r["tag"]) for r in as_dicts(jobs.extract_since(spark, sf01, since=since, out_dir=scratch))}
    assert got == {k for k, r in images.items() if r["modification_time"] > cut}
    everything = jobs.extract_since(spark, sf01, since="2000-01-01 00:00:00", out_dir=scratch)
    assert everything.count() == len(images)
    assert rows_of(runs.read_outcomes(spark, scratch)) == rows_of(
        jobs.extract_campaign(spark, sf01, out_dir=os.path.join(scratch, "full")))


def test_image_that_left_the_listing_loses_its_rows(spark, sf01, scratch):
    raw, log, targets = (src.read_raw_frames(spark, sf01), src.read_logbook_text(spark, sf01),
                         src.read_targets(spark, sf01))
    runs.run_campaign(spark, raw, log, targets, scratch)
    path = runs.read_outcomes(spark, scratch).where("status = 'ok'").orderBy("path").first()["path"]
    assert runs.run_since(spark, raw.where(F.col("path") != path), log, targets, scratch,
                          dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).count() == 0
    left = rows_of(runs.read_outcomes(spark, scratch))
    runs.run_campaign(spark, raw, log, targets, scratch)
    everything = rows_of(runs.read_outcomes(spark, scratch))
    assert left == [r for r in everything if path not in r]


def test_resume_finds_its_earlier_attempts(spark, sf01):
    jobs.resume_after_stop(spark, sf01)
    assert jobs.resume_after_stop(spark, sf01).count() == 0


def test_merge_after_redelivery_equals_fresh_extraction(spark, sf01, scratch):
    raw, log, targets = (src.read_raw_frames(spark, sf01), src.read_logbook_text(spark, sf01),
                         src.read_targets(spark, sf01))
    from slitflow.operators.listing import campaign_images
    from slitflow.plans import campaign as cp
    from slitflow.sinks.tables import write_by_night
    spectra_dir = os.path.join(scratch, "spectra")
    old_images = cp.select_version(campaign_images(raw), raw, "oldest")
    old = cp.image_outcomes(raw, log, targets, images=old_images)
    write_by_night(cp.spectra_of(old).select(*schemas.SPECTRA.fieldNames()), spectra_dir, "all")
    merged = runs.merge_redelivered(spark, raw, log, targets, spectra_dir,
                                    old_images.select("night", "tag", "modification_time"))
    assert rows_of(merged) == rows_of(jobs.extract_spectra(spark, sf01))


def test_export_and_read_back_spectrum_files(spark, sf01, scratch):
    exported = as_dicts(jobs.export_spectrum_files(spark, sf01, out_dir=scratch))
    assert all(r["file_name"].endswith("_spectrum.fits") for r in exported)
    for r in exported:
        assert os.path.exists(os.path.join(scratch, r["file_name"]))
    back = jobs.fits_files.read_spectrum_files(spark, scratch)
    want = jobs.extract_spectra(spark, sf01)
    norm = lambda df: sorted((r[0], r[1], r[2], r[3], repr(r[4])) for r in df.collect())
    assert norm(back) == norm(want)
    leftovers = [f for _, _, fs in os.walk(scratch) for f in fs if f.endswith(".tmp")]
    assert leftovers == []


def test_write_spectra_twice_gives_same_rows(spark, sf01, scratch):
    a = rows_of(jobs.write_spectra(spark, sf01, out_dir=scratch))
    b = rows_of(jobs.write_spectra(spark, sf01, out_dir=scratch))
    assert a == b
    assert len(a) == len(set(a))
    assert rows_of(read_by_night(spark, os.path.join(scratch, "spectra"), schemas.SPECTRA)) == a


def test_ledger_comparison(spark, sf01):
    got = as_dicts(jobs.status_changes_since_ledger(spark, sf01))
    assert all(r["old_status"] != r["new_status"] for r in got)
