"""Shift of each spectrum against its target's reference, found by correlation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.operators.extract import WINDOW_LENGTH
from slitflow.operators.frames import ship_code
from slitflow.operators.spectra import MAX_REFERENCE_ROWS

MIN_PAIRS = 32
# Correlations closer than this are ties; rounding must not decide a shift.
TIE = 1e-12


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows with their largest value at 1, so that products stay in range."""
    most = np.nanmax(np.abs(rows), axis=1, initial=0.0, keepdims=True)
    return rows / np.where(most > 0, most, 1.0)


def best_shifts(flux: np.ndarray, reference: np.ndarray, max_shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Shift and correlation of many spectra at once; the correlation is NaN where none counts.

    Row i of ``reference`` holds the bins from -max_shift to max_shift past the last bin of the spectrum.
    """
    x = _scaled(np.where(np.isfinite(flux), flux, np.nan))
    y = _scaled(np.where(np.isfinite(reference) & (reference > 0), reference, np.nan))
    shift, best = np.zeros(len(x), np.int32), np.full(len(x), np.nan)
    for s in sorted(range(-max_shift, max_shift + 1), key=lambda s: (abs(s), s)):
        # Bin b + s of the image meets bin b of the reference.
        other = y[:, max_shift - s:max_shift - s + x.shape[1]]
        both = ~np.isnan(x) & ~np.isnan(other)
        n = both.sum(axis=1)
        a, b = np.where(both, x, 0.0), np.where(both, other, 0.0)
        spread = [np.where(both, v, -np.inf).max(axis=1) > np.where(both, v, np.inf).min(axis=1) for v in (x, other)]
        da, db = (np.where(both, v - v.sum(axis=1, keepdims=True) / np.maximum(n, 1)[:, None], 0.0) for v in (a, b))
        size = np.sqrt((da ** 2).sum(axis=1)) * np.sqrt((db ** 2).sum(axis=1))
        counts = (n >= MIN_PAIRS) & spread[0] & spread[1] & (size > 0)
        r = np.where(counts, (da * db).sum(axis=1) / np.where(counts, size, 1.0), np.nan)
        better = counts & (np.isnan(best) | (r > best + TIE))
        shift[better], best[better] = s, r[better]
    return shift, best


def align_spectra(arrays: DataFrame, reference: DataFrame, max_shift: int = 8) -> DataFrame:
    """Each spectrum on its reference's wavelengths, one row per reference bin.

    The shift with the largest correlation wins, of equal ones the smallest, then the negative one.
    Spectra without a shift that counts, as those of targets without a reference, give no rows.
    """
    ship_code()
    length = WINDOW_LENGTH
    lines = reference.select("target", "bin", "wavelength_nm", "ref_flux").distinct()
    per_target = lines.groupBy("target").agg(F.sort_array(F.collect_list(
        F.struct("bin", "wavelength_nm", "ref_flux"))).alias("lines"))
    if reference.limit(MAX_REFERENCE_ROWS + 1).count() <= MAX_REFERENCE_ROWS:
        per_target = F.broadcast(per_target)

    @F.pandas_udf("shift int, correlation double")
    def find(flux: pd.Series, bins: pd.Series, values: pd.Series) -> pd.DataFrame:
        dense = np.full((len(flux), length + 2 * max_shift), np.nan)
        for row, at, ref in zip(dense, bins, values):
            at = np.asarray(at, np.int64) + max_shift
            near = (at >= 0) & (at < len(row))
            row[at[near]] = np.asarray(ref, np.float64)[near]
        x = np.stack(flux.to_list()).astype(np.float64) if len(flux) else np.zeros((0, length))
        shift, correlation = best_shifts(x, dense, max_shift)
        return pd.DataFrame({"shift": shift, "correlation": pd.array(
            [None if np.isnan(c) else c for c in correlation], "Float64")})

    found = (arrays.join(per_target, "target")
             .withColumn("found", find("flux", F.col("lines.bin"), F.col("lines.ref_flux")))
             .where(F.col("found.correlation").isNotNull()))
    rows = found.select("night", "tag", "target", "flux", "found.shift", "found.correlation", F.inline("lines"))
    return rows.select("night", "tag", "target", F.col("bin").cast("int").alias("bin"), "wavelength_nm", "shift",
                       "correlation", F.get("flux", F.col("bin") + F.col("shift")).alias("flux"))
