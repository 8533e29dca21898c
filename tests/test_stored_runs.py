"""Runs on stored files, after corrections, and changes that leave other images' files alone."""

import csv
import glob
import os

from pyspark.sql import functions as F

import brute
from conftest import as_dicts
from slitflow import DEFAULT_ROOT, jobs, schemas
from slitflow.functions import fits
from slitflow.plans import campaign as cp
from slitflow.plans import runs
from slitflow.sources import tables as src


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def inputs(spark, folder):
    return src.read_raw_frames(spark, folder), src.read_logbook_text(spark, folder), src.read_targets(spark, folder)


def stored_files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_whole_job_on_files_and_csv(spark, sf01, scratch):
    newest = {}
    for r in brute.rows(sf01, "raw_frames"):
        if r["path"].startswith(DEFAULT_ROOT + "/"):
            newest[r["path"]] = max(newest.get(r["path"], r), r, key=lambda v: v["modification_time"])
    for path, r in newest.items():
        place = os.path.join(scratch, "data", path[len(DEFAULT_ROOT) + 1:])
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "wb") as f:
            f.write(r["content"])
    with open(os.path.join(scratch, "log.csv"), "w", newline="", encoding="utf-8") as f:
        lines = csv.DictWriter(f, schemas.LOGBOOK_COLUMNS, lineterminator="\n")
        lines.writeheader()
        lines.writerows(brute.rows(sf01, "logbook"))
    out, targets = os.path.join(scratch, "out"), src.read_targets(spark, sf01)
    run = lambda nights=None: runs.run_files(spark, os.path.join(scratch, "data"), os.path.join(scratch, "log.csv"), targets, out, nights)
    plain = lambda df: sorted((r["night"], r["tag"], r["status"], r["error"]) for r in df.collect())
    first = run()
    want = plain(jobs.extract_campaign(spark, sf01, out_dir=os.path.join(scratch, "table")))
    assert plain(first.outcomes) == want
    spectra = rows_of(first.spectra)
    assert spectra == rows_of(runs.read_spectra(spark, os.path.join(scratch, "table")))
    other = {f: t for f, t in stored_files(out).items() if "night=" in f and "night=20170605" not in f}
    night = run(["20170605", "19990101"])
    assert plain(night.outcomes) == [r for r in want if r[0] == "20170605"]
    assert night.summary.first()["n_found"] == sum(r[0] == "20170605" for r in want)
    assert rows_of(runs.read_spectra(spark, out)) == spectra
    assert other.items() <= stored_files(out).items()


def test_only_corrected_images_are_processed_again(spark, sf01, scratch):
    raw, log, targets = inputs(spark, sf01)
    older = log.selectExpr("tag", "date_obs", "target", "if(tag like '%5.fits', xpos, '1') as xpos",
                           *schemas.LOGBOOK_COLUMNS[4:])
    runs.run_campaign(spark, raw, older, targets.withColumn("aliases", F.array().cast("array<string>")), scratch)
    before = stored_files(scratch)
    earlier = {(r["night"], r["tag"]): r["inputs"] for r in as_dicts(runs._stored_outcomes(spark, scratch))}
    now = {(r["night"], r["tag"]): r["inputs"] for r in as_dicts(cp.image_metadata(raw, log, targets).table)}
    fresh = runs.run_corrected(spark, raw, log, targets, scratch)
    assert {(r["night"], r["tag"]) for r in fresh.collect()} == {k for k in now if now[k] != earlier[k]}
    assert 0 < fresh.count() < len(now)
    assert before.items() <= stored_files(scratch).items()
    full = runs.run_campaign(spark, raw, log, targets, os.path.join(scratch, "full"))
    assert rows_of(runs.read_outcomes(spark, scratch)) == rows_of(full.outcomes)
    assert rows_of(runs.read_spectra(spark, scratch)) == rows_of(full.spectra)
    assert runs.run_corrected(spark, raw, log, targets, scratch).count() == 0
    nights = [r[0] for r in full.outcomes.select("night").distinct().collect()]
    runs.compact_run(spark, scratch, nights)
    assert rows_of(runs.read_spectra(spark, scratch)) == rows_of(full.spectra)
    assert spark.read.parquet(os.path.join(scratch, "outcomes")).where("tag is not null").count() == len(now)


def test_chosen_nights_are_decoded_once(spark, sf01, scratch, monkeypatch):
    plans = []
    from slitflow.sinks import tables
    write = tables.write_by_night
    monkeypatch.setattr(tables, "write_by_night", lambda df, *a: (plans.append(df._jdf.queryExecution().toString()), write(df, *a)))
    jobs.extract_selected_nights(spark, sf01, out_dir=scratch)
    optimized = [p.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0] for p in plans]
    assert [p.count("MapInArrow") for p in optimized] == [1, 0]


def test_header_strings_of_others_and_of_our_own():
    card = lambda text: text.ljust(80)
    # A made-up header in which an ampersand is just a sign.
    assert fits.keyword_values([card("OBJECT  = 'M51 &'"), card("CONTINUE  'B'")]) == [(0, "OBJECT", "M51 &")]
    for name in ["50% grey", "a'b", "ñandú", "x" * 150, "é" * 90, "M51 &"]:
        cards, _ = fits.header_cards(fits.encode_spectrum([1.0], name))
        values = {k: v for _, k, v in fits.keyword_values(cards)}
        assert (values["OBJECT"] == name) == name.isascii()
        assert (fits.ENCODED_CARD in values) != name.isascii()
