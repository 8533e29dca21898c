"""FITS decoding against files built by hand, independent of the library's writer."""

import math
import struct
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pytest

from slitflow.functions import fits
from slitflow.operators.frames import frame_products, refine_trace


def card(text):
    return text.ljust(80)[:80]


def header(cards, pad_blocks=0):
    body = "".join(card(c) for c in cards) + card("END")
    body += " " * (-len(body) % 2880)
    body += " " * 2880 * pad_blocks
    return body.encode("ascii")


def image(bitpix, width, height, values, extra=(), raw=False):
    fmt = {8: "B", 16: "h", 32: "i", 64: "q", -32: "f", -64: "d"}[bitpix]
    cards = [f"SIMPLE  = {'T':>20}", f"BITPIX  = {bitpix:>20}", f"NAXIS   = {2:>20}",
             f"NAXIS1  = {width:>20}", f"NAXIS2  = {height:>20}", *extra]
    data = struct.pack(">" + fmt * len(values), *values)
    data += b"\0" * (-len(data) % 2880)
    return header(cards) + data


@pytest.mark.parametrize("bitpix,values", [
    (8, [0, 1, 255, 7, 8, 9]),
    (16, [-32768, -1, 0, 1, 32767, 5]),
    (32, [-2**31, -1, 0, 1, 2**31 - 1, 5]),
    (64, [-2**40, -1, 0, 1, 2**40, 5]),
    (-32, [0.5, -1.25, float("nan"), 3.0, 1e10, -0.0]),
    (-64, [0.1, -1e300, float("nan"), 3.0, 1e-300, 2.5]),
])
def test_each_bitpix(bitpix, values):
    f = fits.decode(image(bitpix, 3, 2, values))
    assert f.valid and f.bitpix == bitpix and f.shape == (2, 3)
    for a, b in zip(f.pixels.ravel(), values):
        assert (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-7)


def test_bzero_and_bscale():
    f = fits.decode(image(16, 2, 1, [-32768, 100], extra=[f"BZERO   = {32768:>20}"]))
    assert list(f.pixels.ravel()) == [0.0, 32868.0]
    g = fits.decode(image(8, 2, 1, [1, 3], extra=[f"BSCALE  = {256:>20}"]))
    assert list(g.pixels.ravel()) == [256.0, 768.0]


def test_long_header_and_row_order():
    extra = [f"HISTORY  step {i}" for i in range(60)]
    f = fits.decode(image(32, 3, 2, [1, 2, 3, 4, 5, 6], extra=extra))
    assert f.valid
    assert f.pixels[1, 0] == 4.0 and f.pixels[0, 2] == 3.0


# Deliberately corrupted copies of a made-up image, one per way a file can break.
@pytest.mark.parametrize("broken", [
    lambda b: b[:2880 - 1],                       # header cut inside the first block
    lambda b: b[:2880],                           # header only, no data
    lambda b: b[:2880 + 10],                      # cut inside the data
    lambda b: b.replace(b"END" + b" " * 77, b" " * 80),   # no END card
    lambda b: b.replace(b"SIMPLE", b"SIMPL\xe9"),  # non-ASCII header byte
])
def test_broken_files_are_invalid(broken):
    good = image(16, 4, 4, list(range(16)))
    f = fits.decode(broken(good))
    assert f is None or not f.valid


def test_other_bitpix_and_axes_are_invalid():
    bad = image(16, 2, 2, [1, 2, 3, 4]).replace(b"BITPIX  =                   16",
                                                 b"BITPIX  =                   24")
    assert not fits.decode(bad).valid
    three = header([f"SIMPLE  = {'T':>20}", f"BITPIX  = {16:>20}", f"NAXIS   = {3:>20}",
                    f"NAXIS1  = {2:>20}", f"NAXIS2  = {2:>20}", f"NAXIS3  = {2:>20}"]) + b"\0" * 2880
    assert not fits.decode(three).valid


def test_card_values():
    assert fits.card_value(card("OBJECT  = 'HD 1    '  / the target")) == "HD 1"
    assert fits.card_value(card("OBJECT  = 'O''Brien/x'")) == "O'Brien/x"
    assert fits.card_value(card("EXPTIME =                  120 / s")) == "120"
    assert fits.card_value(card("HISTORY  step 1")) is None
    assert fits.card_value(card("COMMENT = not a value card")) == "not a value card"


def test_spectrum_export_round_trip():
    flux = np.array([1.5, float("nan"), -2.0] + [float(i) for i in range(61)])
    data = fits.encode_spectrum(flux, "HD 905417")
    assert len(data) % 2880 == 0
    f = fits.decode(data, min_axes=1)
    assert f.valid and f.bitpix == -64 and f.shape == (64,)
    assert f.values["OBJECT"] == "HD 905417"
    np.testing.assert_array_equal(f.pixels, flux)


def test_trace_refinement_moves_to_the_trace():
    img = np.full((30, 80), 100.0)
    img[13, :] += 1000.0
    img[14, :] += 1000.0
    y, c, rounds = refine_trace(img, 5, 12)
    assert (y, c, rounds) == (14, 13.5, 2)
    flat = np.full((30, 80), 100.0)
    y2, c2, r2 = refine_trace(flat, 5, 12)
    assert (y2, c2, r2) == (12, None, 1)


def test_image_bytes_reach_python_in_small_batches(spark):
    limits = {f"spark.sql.execution.arrow.{n}": None for n in ("maxBytesPerBatch", "maxRecordsPerBatch")}
    for name in limits:
        limits[name] = spark.conf.get(name)
        spark.conf.unset(name)
    try:
        files = spark.range(0, 40, 1, 1).selectExpr("id", "cast(repeat('x', 1000000) as binary) AS content")
        assert frame_products(files, {"cards"}).where("not header_ok").count() == 40

        def sizes(batches):
            for b in batches:
                yield pa.RecordBatch.from_pydict({"id": [b.nbytes]})

        got = [r["id"] for r in files.mapInArrow(sizes, "id long").collect()]
        assert sum(got) > 40_000_000 and max(got) < 12_000_000
    finally:
        for name, value in limits.items():
            spark.conf.set(name, value)


def test_frame_products_on_spark(spark):
    good = image(16, 70, 12, [i % 50 for i in range(70 * 12)])
    rows = [("a", good, 0, 5), ("b", b"junk", 0, 5), ("c", good, 10, 5)]
    df = spark.createDataFrame(rows, "name string, content binary, xpos int, ypos int")
    out = {r["name"]: r for r in frame_products(df, {"window", "stats", "cards"}).collect()}
    assert out["a"]["valid"] and out["a"]["in_bounds"] and len(out["a"]["window"]) == 9 * 64
    assert out["b"]["header_ok"] is False and out["b"]["valid"] is False
    assert out["c"]["in_bounds"] is False and out["c"]["window"] is None
    assert out["a"]["n_pixels"] == 70 * 12
    assert {c["keyword"] for c in out["a"]["cards"]} >= {"SIMPLE", "BITPIX", "NAXIS1"}


def test_rows_match_full_decode():
    vals = list(range(5 * 7))
    f = fits.decode(image(32, 7, 5, vals))
    np.testing.assert_array_equal(f.rows(1, 3), np.array(vals, float).reshape(5, 7)[1:3])
    np.testing.assert_array_equal(f.rows(-2, 99), np.array(vals, float).reshape(5, 7))


def test_large_frame_extracts_without_exploding_pixels(spark):
    # A made-up 32 MB frame of 16-bit pixels.
    h, w = 2048, 8192
    data = (np.arange(h * w, dtype=np.int64) % 1000).astype(">i2")
    cards = [f"SIMPLE  = {'T':>20}", f"BITPIX  = {16:>20}", f"NAXIS   = {2:>20}",
             f"NAXIS1  = {w:>20}", f"NAXIS2  = {h:>20}"]
    blob = header(cards) + data.tobytes() + b"\0" * (-data.nbytes % 2880)
    df = spark.createDataFrame([("big", blob, 100, 1000)], "name string, content binary, xpos int, ypos int")
    row = frame_products(df, {"window"}).first()
    assert row["in_bounds"] and len(row["window"]) == 9 * 64
    expect = (np.arange(h * w) % 1000).reshape(h, w)[996:1005, 100:164].ravel()
    np.testing.assert_array_equal(np.array(row["window"]), expect)


def test_decode_frames_on_odd_rows_matches_brute_force(spark, odd):
    import math as _m

    import brute
    from slitflow import jobs
    want = {}
    for k, r in brute.campaign(brute.rows(odd, "raw_frames")).items():
        f = brute.decode(r["content"])
        want[k] = (f is not None and f["valid"]), (f["values"] if f and f["valid"] else None)
    got = {(r["night"], r["tag"]): r for r in jobs.decode_frames(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (valid, values) in want.items():
        assert got[k]["valid"] == valid, k
        if valid:
            assert len(got[k]["pixels"]) == len(values)
            assert all((_m.isnan(a) and _m.isnan(b)) or a == b for a, b in zip(got[k]["pixels"], values)), k
        else:
            assert got[k]["pixels"] is None and got[k]["bitpix"] is None


def test_frame_headers_on_odd_rows_match_brute_force(spark, odd):
    import brute
    from slitflow import jobs
    want = set()
    for (night, tag), r in brute.campaign(brute.rows(odd, "raw_frames")).items():
        f = brute.decode(r["content"])
        if f is None:
            continue
        for no, c in enumerate(f["cards"]):
            v = brute.value_of(c)
            if v is not None:
                want.add((night, tag, no, c[:8].rstrip(), v))
    got = {tuple(r) for r in jobs.frame_headers(spark, odd).collect()}
    assert got == want


def test_pixel_statistics_on_odd_rows(spark, odd):
    import math as _m
    import statistics as _st

    import brute
    from slitflow import jobs
    got = {(r["night"], r["tag"]): r for r in jobs.frame_pixel_statistics(spark, odd).collect()}
    for k, r in brute.campaign(brute.rows(odd, "raw_frames")).items():
        f = brute.decode(r["content"])
        if not (f and f["valid"]):
            assert k not in got
            continue
        good = [v for v in f["values"] if not _m.isnan(v)]
        g = got[k]
        assert (g["n_pixels"], g["n_nan"]) == (len(f["values"]), len(f["values"]) - len(good))
        if good:
            assert (g["min_value"], g["max_value"]) == (min(good), max(good))
            assert g["median_value"] == _st.median(good)
            assert _m.isclose(g["mean_value"], _st.fmean(good), rel_tol=1e-9)
        else:
            assert g["mean_value"] is None and g["median_value"] is None


def test_long_and_foreign_target_names_survive_export():
    # Names made up for the test.
    for name in ("x" * 67, "x" * 68, "x" * 69, "O'" * 60, "Étoile de Kapteyn 100%", "BD+33 2642", "ends in &", "名" * 40):
        data = fits.encode_spectrum(np.zeros(64), name)
        f = fits.decode(data, min_axes=1)
        assert f.valid and unquote(f.values["OBJECT"]) == name
    assert fits.decode(fits.encode_spectrum([0.0], "BD+33 2642"), min_axes=1).values["OBJECT"] == "BD+33 2642"


def test_huge_axes_are_invalid():
    header = "".join(c.ljust(80) for c in (
        "SIMPLE  = T", "BITPIX  = 16", "NAXIS   = 2", "NAXIS1  = 4294967296", "NAXIS2  = 4294967296", "END"))
    assert not fits.decode(header.ljust(2880).encode() + bytes(2880)).valid
