import pytest

import brute
from slitflow import jobs
from slitflow.operators.safe_map import RemoteServiceError, call_safely


class ParseError(ValueError):
    pass


def test_error_classes_become_outcomes():
    def raises(exc):
        def fn(*args):
            raise exc
        return fn
    assert call_safely(raises(ParseError("x")), "p", "t", 0, 0, b"")[0] == "value_error"
    assert call_safely(raises(RemoteServiceError("x")), "p", "t", 0, 0, b"")[0] == "remote_error"
    assert call_safely(raises(IndexError("x")), "p", "t", 0, 0, b"")[0] == "index_error"
    assert call_safely(lambda *a: 42, "p", "t", 0, 0, b"") == ("ok", "42")
    with pytest.raises(KeyError):
        call_safely(raises(KeyError("x")), "p", "t", 0, 0, b"")


def test_default_function_over_usable_images(spark, sf01):
    truth = brute.outcomes(sf01)
    got = {(r["night"], r["tag"]): r for r in jobs.apply_with_outcomes(spark, sf01).collect()}
    usable = {k: v for k, v in truth.items() if v["status"] != "skipped"}
    assert set(got) == set(usable)
    for k, rec in usable.items():
        # The example function checks validity and the window, not the catalog.
        want = "ok" if rec["status"] == "remote_error" else rec["status"]
        if rec["status"] == "remote_error":
            frame = brute.decode(rec["raw"]["content"])
            x, y = rec["line"]["xpos"], rec["line"]["ypos"]
            if x < 0 or x + 63 >= frame["width"] or y - 4 < 0 or y + 4 >= frame["height"]:
                want = "index_error"
        assert got[k]["status"] == want, k


def test_unlisted_exception_fails_the_job(spark, sf001):
    def broken(path, target, xpos, ypos, content):
        raise KeyError(path)
    with pytest.raises(Exception, match="KeyError"):
        jobs.apply_with_outcomes(spark, sf001, fn=broken).collect()
