import csv
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import as_dicts
from slitflow.functions.columns import plain_path
from slitflow.operators import logbook as lb
from slitflow.sources import tables as src
from slitflow.sources.files import list_files, name_pattern


def test_logbook_csv_with_renamed_columns(spark, scratch):
    path = os.path.join(scratch, "log.csv")
    with open(path, "w") as f:
        # A made-up two-line logbook with its own column names.
        f.write("file;object;x;y;skip\n")
        f.write("a.fits; HD 1 ;12.0; 7 ;\n")
        f.write("b.fits;HD 2;-;3;1\n")
    text = src.read_logbook_csv(spark, path, ";", {"tag": "file", "target": "object", "xpos": "x", "ypos": "y"})
    got = {r["tag"]: r for r in as_dicts(lb.read_logbook(text))}
    assert (got["a.fits"]["target"], got["a.fits"]["xpos"], got["a.fits"]["ypos"]) == ("HD 1", 12, 7)
    assert got["b.fits"]["xpos"] is None and got["b.fits"]["skip"] is True
    assert got["a.fits"]["exptime"] is None


def test_file_listing_and_scan(spark, scratch):
    for rel, data in [("20170601/a.fits", b"x" * 10), ("20170601/_skip.fits", b"y"),
                      ("20170601/empty.fits", b""), ("top.fits", b"z")]:
        p = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(data)
    listed = {r["path"]: r["length"] for r in as_dicts(list_files(spark, scratch, "*/*.fits"))}
    assert listed == {"20170601/a.fits": 10, "20170601/_skip.fits": 1, "20170601/empty.fits": 0}
    scanned = src.scan_files(spark, f"{scratch}/*/*.fits").select(plain_path().alias("p"), "content").first()
    assert scanned["p"].startswith("/") and bytes(scanned["content"]) == b"x" * 10


@pytest.mark.parametrize(("pattern", "names"), [
    ("2017*/*.fits", ["20170601/a b.fits", "20170601/é+%20.fits", "20170602/_x.fits"]),
    ("*/*", ["20170601/a b.fits", "20170601/é+%20.fits", "20170602/_x.fits", "20170602/A.FITS", "odd[1]/n.txt"]),
    ("{20170602,odd[1]}/[A_n]*", ["20170602/_x.fits", "20170602/A.FITS", "odd[1]/n.txt"]),
    ("2017060?/?.FITS", ["20170602/A.FITS"]),
    ("*.fits", ["top.fits"]),
    ("*/*/*.fits", ["20170601/deep/z.fits"]),
    ("nothing/*", []),
    (None, ["20170601/a b.fits", "20170601/é+%20.fits", "20170602/_x.fits", "20170602/A.FITS", "odd[1]/n.txt",
            "top.fits", "20170601/deep/z.fits", "20170601/deep/er/.hidden"])])
def test_listing_follows_the_pattern(spark, scratch, pattern, names):
    for name in ["20170601/a b.fits", "20170601/é+%20.fits", "20170602/_x.fits", "20170602/A.FITS", "odd[1]/n.txt",
                 "top.fits", "20170601/deep/z.fits", "20170601/deep/er/.hidden"]:
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(name.encode())
    got = {r["path"]: r["length"] for r in as_dicts(list_files(spark, scratch, pattern))}
    assert got == {name: len(name.encode()) for name in names}
    assert list_files(spark, f"{scratch}/missing", pattern).count() == 0


def test_name_patterns_match_literally():
    match = lambda glob, name: re.fullmatch(name_pattern(glob), name) is not None
    assert match("a.b+c", "a.b+c") and not match("a.b+c", "aXb+c")
    assert match("[^a]", "^") and not match("[^a]", "b") and match("[a-c]", "-") and not match("[a-c]", "b")
    assert match("x[", "x[") and match("{a,}b", "b") and not match("*.fits", "x.FITS")


def test_logbook_csv_keeps_every_cell(spark, scratch):
    cells = [' lead, and "quoted" ', "two\nlines", 'back\\slash "', "ñandú; 漢字", "win\r\nbreak", "", '""']
    with open(os.path.join(scratch, "log.csv"), "w", newline="", encoding="utf-8") as f:
        # A made-up logbook whose comments hold everything that CSV has to quote.
        rows = csv.writer(f, lineterminator="\n")
        rows.writerow(["tag", "comment"])
        rows.writerows([f"{i}.fits", cell] for i, cell in enumerate(cells))
    got = {r["tag"]: r["comment"] or "" for r in as_dicts(src.read_logbook_csv(spark, os.path.join(scratch, "log.csv")))}
    assert got == {f"{i}.fits": cell for i, cell in enumerate(cells)}
