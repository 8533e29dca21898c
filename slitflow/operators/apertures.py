"""Signal to noise of the spectra under several aperture widths."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slitflow.functions.quantiles import exact_median
from slitflow.operators.frames import WINDOW_HALF, WINDOW_LENGTH, ship_code


def signal_to_noise(windows: np.ndarray, half_widths: tuple[int, ...]) -> np.ndarray:
    """Median flux over noise of each window (n, rows, bins) for each half width; NaN where undefined."""
    half = windows.shape[1] // 2
    sky = windows[:, [0, 1, -2, -1]]
    level = sky.sum(axis=1) / 4
    pixels = sky.reshape(len(windows), -1)
    pixels = np.where(np.isfinite(pixels), pixels, np.nan)
    known = (~np.isnan(pixels)).sum(axis=1)
    mean = np.nansum(pixels, axis=1) / np.maximum(known, 1)
    spread = np.sqrt(np.nansum((pixels - mean[:, None]) ** 2, axis=1) / np.maximum(known - 1, 1))
    differ = (np.where(np.isnan(pixels), -np.inf, pixels).max(axis=1)
              > np.where(np.isnan(pixels), np.inf, pixels).min(axis=1))
    out = np.full((len(windows), len(half_widths)), np.nan)
    for k, h in enumerate(half_widths):
        flux = windows[:, half - h:half + h + 1].sum(axis=1) - (2 * h + 1) * level
        flux = np.sort(np.where(np.isfinite(flux), flux, np.nan), axis=1)  # NaN goes last
        n = (~np.isnan(flux)).sum(axis=1)
        row = np.arange(len(flux))
        middle = (flux[row, np.maximum(n - 1, 0) // 2] + flux[row, np.minimum(n // 2, flux.shape[1] - 1)]) / 2
        good = differ & (n > 0) & (spread > 0)
        out[good, k] = middle[good] / (spread[good] * np.sqrt(2 * h + 1))
    return out


def compare_aperture_widths(good: DataFrame, half_widths: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Median signal to noise per disperser and half width, and the best width of each disperser.

    ``good`` has the cutout ``window`` and the ``disperser`` of each image. Medians are exact for
    any number of images, and no task holds a disperser's images.
    """
    if any(h < 0 or h > WINDOW_HALF - 2 for h in half_widths):
        raise ValueError("apertures must stay clear of the background rows")
    ship_code()
    widths = tuple(sorted(set(half_widths)))

    @F.pandas_udf("array<double>")
    def measure(window: pd.Series) -> pd.Series:
        with np.errstate(invalid="ignore", over="ignore"):
            cut = np.stack(window.to_list()).reshape(len(window), -1, WINDOW_LENGTH)
            return pd.Series(list(signal_to_noise(cut, widths)))

    # The median's groups need a key that is never null.
    key = F.coalesce(F.concat(F.lit("="), "disperser"), F.lit(""))
    measured = (good.select(key.alias("key"), F.posexplode(measure("window")).alias("k", "snr"))
                .where(F.col("snr").isNotNull() & ~F.isnan("snr")))
    medians = exact_median(measured, ["key", "k"], "snr", "median_snr")
    half_width = F.element_at(F.array(*map(F.lit, widths)), F.col("k") + 1)
    order = Window.partitionBy("key").orderBy(F.desc("median_snr"), "k")  # a few rows for each disperser
    return medians.withColumn("best", F.row_number().over(order) == 1).select(
        F.when(F.col("key") != "", F.substring("key", 2, 2 ** 31 - 1)).alias("disperser"),
        half_width.cast("int").alias("half_width"), F.col("n").alias("n_images"), "median_snr", "best")
