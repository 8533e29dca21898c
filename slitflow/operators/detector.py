"""Master bias and flat frames, and the correction of extraction windows with them.

Frames are cut into short runs of pixels within one row. Every run is combined
over all its frames in one small task, so neither a frame size nor a season of
calibration frames ends up in one place, and a science image meets only the few
runs that its extraction window touches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slitflow.operators.frames import WINDOW_HALF, WINDOW_LENGTH, decode_work, ship_code

# Pixels of one run at most, and pixel values that one task combines at most.
RUN_PIXELS = 1_024
TASK_VALUES = 16_000_000
RUN = ["width", "height", "y", "run"]
NAN = float("nan")


def run_length(n_frames: int) -> int:
    """Pixels in a run, so that one run of all frames stays small."""
    return max(1, min(RUN_PIXELS, TASK_VALUES // max(n_frames, 1)))


def calibration_frames(params: DataFrame, kind: str) -> DataFrame:
    """The images whose logbook line has ``kind`` ('bias' or 'flat') as target and is not marked as skipped."""
    return params.where((F.lower("log_target") == kind) & ~F.col("log_skip")).select(
        "path", "modification_time", "copy", "night", "tag")


def pixel_runs(work: DataFrame, raw: DataFrame, length: int) -> DataFrame:
    """The valid frames of ``work`` in runs: night, tag, width, height, y, run and values."""
    frames = decode_work(work, raw, {"pixels"}).where("valid")
    per_row = f"cast(ceil(width / {length}) as int)"
    cut = F.expr(f"transform(sequence(0, height * {per_row} - 1), k -> struct("
                 f"cast(k div {per_row} as int) as y, k % {per_row} as run, slice(pixels, "
                 f"cast(k div {per_row} as int) * width + k % {per_row} * {length} + 1, "
                 f"least({length}, width - k % {per_row} * {length})) as values))")
    return frames.select("night", "tag", "width", "height", F.inline(cut))


def median_runs(runs: DataFrame) -> DataFrame:
    """The median over all frames at each pixel, of finite values; NaN where there is none."""
    ship_code()

    def combine(rows: pa.Table) -> pa.Table:
        stack = rows["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        values = np.sort(np.where(np.isfinite(stack), stack, np.nan), axis=0)  # NaN goes last
        n = (~np.isnan(values)).sum(axis=0)
        at = np.arange(values.shape[1])
        middle = (values[np.maximum(n - 1, 0) // 2, at] + values[np.minimum(n // 2, len(values) - 1), at]) / 2
        one = pa.ListArray.from_arrays(pa.array([0, len(middle)], pa.int32()), pa.array(middle, from_pandas=False))
        return rows.select(RUN).slice(0, 1).append_column("values", one)

    return runs.groupBy(*RUN).applyInArrow(combine, "width int, height int, y int, run int, values array<double>")


def _less_bias(values: Column, bias: Column) -> Column:
    """Pixel values minus the master bias; as they are where there are no bias frames."""
    return F.when(bias.isNull(), values).otherwise(F.zip_with(values, bias, lambda v, b: v - b))


def flat_runs(runs: DataFrame, bias: DataFrame) -> DataFrame:
    """Flat frames without bias, each divided by its mean; frames with a mean that is not above 0 are left out.

    ``runs`` should be stored: it is read twice.
    """
    clean = (runs.join(bias.withColumnRenamed("values", "bias"), RUN, "left")
             .withColumn("values", _less_bias(F.col("values"), F.col("bias"))).drop("bias"))
    finite = F.filter("values", lambda v: ~F.isnan(v) & (F.abs(v) < float("inf")))
    means = (clean.select("night", "tag", finite.alias("v"))
             .groupBy("night", "tag").agg((F.try_divide(F.sum(F.aggregate("v", F.lit(0.0), lambda a, v: a + v)),
                                                        F.sum(F.size("v")))).alias("mean"))
             .where(F.col("mean") > 0))
    return (clean.join(means, ["night", "tag"])
            .withColumn("values", F.transform("values", lambda v: v / F.col("mean"))).drop("mean"))


def correct_windows(good: DataFrame, bias: DataFrame, flat: DataFrame, length: int) -> DataFrame:
    """Replace each image's cutout by (pixel - master bias) / master flat.

    NaN where a master has no value or the master flat is not above 0. Without frames of the image's
    size, the master bias is 0 and the master flat 1. ``length`` is the masters' run length.
    """
    first, last = F.floor(F.col("xpos") / length), F.floor((F.col("xpos") + WINDOW_LENGTH - 1) / length)
    pieces = (good.select("night", "tag", "target", "width", "height", "xpos", "ypos", "window",
                          F.explode(F.sequence(F.lit(0), F.lit(2 * WINDOW_HALF))).alias("line"))
              .select("night", "tag", "target", "width", "height", "xpos", "line",
                      (F.col("ypos") - WINDOW_HALF + F.col("line")).alias("y"),
                      F.slice("window", F.col("line") * WINDOW_LENGTH + 1, WINDOW_LENGTH).alias("pixels"),
                      F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("run")))
    start = F.greatest(F.col("xpos"), F.col("run") * length)
    stop = F.least(F.col("xpos") + WINDOW_LENGTH, (F.col("run") + 1) * length)
    part = lambda values, origin: F.slice(values, start - origin + 1, stop - start)
    met = (pieces.join(bias.withColumnRenamed("values", "bias"), RUN, "left")
           .join(flat.withColumnRenamed("values", "flat"), RUN, "left"))
    clean = _less_bias(part("pixels", F.col("xpos")), part("bias", F.col("run") * length))
    usable = lambda f: ~F.isnan(f) & (f > 0)
    flattened = F.when(F.col("flat").isNull(), clean).otherwise(F.zip_with(
        clean, part("flat", F.col("run") * length), lambda v, f: F.when(usable(f), F.try_divide(v, f)).otherwise(F.lit(NAN))))
    ordered = F.sort_array(F.collect_list(F.struct("line", "run", flattened.alias("values"))))
    return met.groupBy("night", "tag", "target").agg(F.flatten(F.transform(ordered, lambda p: p["values"])).alias("window"))
