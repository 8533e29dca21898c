"""Logbook cell parsing against Python's own number and date parsing, on many generated cells."""

import datetime as dt
import math
import random

from slitflow.functions.columns import as_double, as_integral, as_utc_timestamp, clean_cell

import brute

ALPHABET = "0123456789.-+e  \t?"


def cells(n, seed=11):
    rnd = random.Random(seed)
    out = ["34", "34.0", " 34 ", "-2", "-0", "1e2", "1.5", ".5", "5.", "nan", "NaN", "-", "?", "",
           "2147483647", "2147483648", "-2147483648", "1e10", "+7", "0x1A", "3,5"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 7))))
    return out


def py_double(text):
    t = brute.clean(text)
    if t is None:
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return v


def test_numbers_match_python(spark):
    data = [(c,) for c in cells(3000)]
    df = spark.createDataFrame(data, "c string").select("c", clean_cell("c").alias("k"))
    got = df.select("c", as_double("k").alias("d"), as_integral("k").alias("i")).collect()
    for r in got:
        want_d = py_double(r["c"])
        if want_d is None or math.isinf(want_d):
            assert r["d"] is None or math.isinf(r["d"]), r["c"]
        else:
            assert r["d"] == want_d, r["c"]
        assert r["i"] == brute.integral(brute.clean(r["c"])), r["c"]


def test_timestamps(spark):
    texts = ["2017-06-02T07:11:26.658", "2017-06-02 07:11:26", "2017-06-02T07:11:26.",
             "2017-06-02  07:11:26", "2017-02-30T00:00:00", "17-06-02T07:11:26", "2017-06-02T7:11:26",
             "2017-06-02T07:11:26Z", "2017-06-02T23:59:59.999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", as_utc_timestamp("t").alias("ts")).collect()}
    assert got["2017-06-02T07:11:26.658"] == dt.datetime(2017, 6, 2, 7, 11, 26, 658000)
    assert got["2017-06-02 07:11:26"] == dt.datetime(2017, 6, 2, 7, 11, 26)
    assert got["2017-06-02T23:59:59.999999"] == dt.datetime(2017, 6, 2, 23, 59, 59, 999999)
    for bad in ["2017-06-02T07:11:26.", "2017-06-02  07:11:26", "2017-02-30T00:00:00",
                "17-06-02T07:11:26", "2017-06-02T7:11:26", "2017-06-02T07:11:26Z"]:
        assert got[bad] is None, bad
