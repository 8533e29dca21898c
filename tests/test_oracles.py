"""Spark jobs against the DuckDB statements that state their results."""

import datetime as dt
import math

import duckdb
import pytest

from slitflow import jobs
from slitflow.operators import listing, logbook, params, resolve

TABLES = ["raw_frames", "logbook", "targets", "reference_spectra", "run_ledger"]

CASES = {
    "list_campaign": (jobs.list_campaign, listing.LIST_CAMPAIGN_SQL),
    "latest_frame_versions": (jobs.latest_frame_versions, listing.LATEST_FRAME_VERSIONS_SQL),
    "ignored_paths": (jobs.ignored_paths, listing.IGNORED_PATHS_SQL),
    "tags_in_several_nights": (jobs.tags_in_several_nights, listing.TAGS_IN_SEVERAL_NIGHTS_SQL),
    "read_logbook": (jobs.read_logbook, logbook.READ_LOGBOOK_SQL),
    "logbook_quarantine": (jobs.logbook_quarantine, logbook.LOGBOOK_QUARANTINE_SQL),
    "repeated_logbook_lines": (jobs.repeated_logbook_lines, logbook.REPEATED_LOGBOOK_LINES_SQL),
    "image_params": (jobs.image_params, params.IMAGE_PARAMS_SQL),
    "unlogged_frames": (jobs.unlogged_frames, params.UNLOGGED_FRAMES_SQL),
    "orphan_logbook_lines": (jobs.orphan_logbook_lines, params.ORPHAN_LOGBOOK_LINES_SQL),
    "campaign_manifest_by_night": (jobs.campaign_manifest_by_night, params.CAMPAIGN_MANIFEST_BY_NIGHT_SQL),
    "resolve_targets": (jobs.resolve_targets, resolve.RESOLVE_TARGETS_SQL),
    "unresolved_target_names": (jobs.unresolved_target_names, resolve.UNRESOLVED_TARGET_NAMES_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "sf01", "sf1"])
def test_matches_duckdb(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = sorted((tuple(norm(v) for v in r) for r in job(spark, d).collect()), key=repr)
    assert got == duck(d, sql)


@pytest.mark.parametrize("name", ["list_campaign", "latest_frame_versions", "ignored_paths",
                                  "tags_in_several_nights", "logbook_quarantine", "repeated_logbook_lines"])
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    got = sorted((tuple(norm(v) for v in r) for r in job(spark, odd).collect()), key=repr)
    assert got == duck(odd, sql)
