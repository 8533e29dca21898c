"""Applying a user function to each usable image, with failures as data.

The function receives one image (path, target, xpos, ypos and its bytes) and
may return a short text result. ``ValueError``, ``RemoteServiceError`` and
``IndexError`` (and their subclasses) become the outcomes value_error,
remote_error and index_error of that image; any other exception fails the
job, as a programming error should. Bytes reach the function through the
same size-checked broadcast join as the built-in extraction, so they are
never shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from slitflow.functions import fits
from slitflow.operators.frames import WINDOW_HALF, WINDOW_LENGTH, ship_code, attach_content
from slitflow.operators.outcomes import with_labels
from slitflow.session import bound_batches


class RemoteServiceError(Exception):
    """A catalog or other remote lookup failed for one image."""


# Exception classes turned into outcomes, most specific status first.
CAUGHT = [
    (ValueError, "value_error"),
    (RemoteServiceError, "remote_error"),
    (IndexError, "index_error"),
]

RESULT_SCHEMA = T.StructType([
    T.StructField("night", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("result", T.StringType()),
])


def call_safely(fn, path, target, xpos, ypos, content):
    """Run ``fn`` on one image; return (status, result)."""
    try:
        out = fn(path, target, xpos, ypos, content)
    except Exception as exc:
        for cls, status in CAUGHT:
            if isinstance(exc, cls):
                return status, None
        raise
    return "ok", None if out is None else str(out)


def apply_with_outcomes(usable: DataFrame, raw: DataFrame, fn) -> DataFrame:
    """Outcome of ``fn`` for each usable image: night, tag, path, status, error, label, result."""
    ship_code()
    work = usable.select("path", "modification_time", "copy", "night", "tag", "target", "xpos", "ypos")
    rows, unique = attach_content(work, raw)
    bound_batches(rows.sparkSession)

    def run(batches):
        for pdf in batches:
            out = [call_safely(fn, p, t, x, y, c)
                   for p, t, x, y, c in zip(pdf["path"], pdf["target"], pdf["xpos"], pdf["ypos"],
                                            pdf["content"])]
            yield pd.DataFrame({
                "night": pdf["night"], "tag": pdf["tag"], "path": pdf["path"],
                "modification_time": pdf["modification_time"],
                "status": [s for s, _ in out], "result": [r for _, r in out]})

    applied = rows.mapInPandas(run, RESULT_SCHEMA)
    if not unique:
        applied = applied.dropDuplicates(["path", "modification_time"])
    return with_labels(applied).select("night", "tag", "path", "status", "error", "label", "result")


def measure_frame(path, target, xpos, ypos, content,
                  length: int = WINDOW_LENGTH, half: int = WINDOW_HALF) -> str:
    """Example per-image function: check the image and report its size and window sum.

    Raises ValueError for bytes that are not a valid image and IndexError when
    the extraction window leaves the frame.
    """
    frame = fits.decode(bytes(content))
    if frame is None or not frame.valid:
        raise ValueError(f"not a valid image: {path}")
    h, w = frame.shape
    if xpos < 0 or xpos + length > w or ypos - half < 0 or ypos + half >= h:
        raise IndexError(f"window outside the frame: {path}")
    cut = frame.rows(ypos - half, ypos + half + 1)[:, xpos:xpos + length]
    return f"{w}x{h} window_sum={float(np.nansum(cut))!r}"
