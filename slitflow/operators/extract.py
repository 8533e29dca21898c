"""Box extraction of 64-bin spectra from the 9 x 64 cutout around the trace.

For bin b (x = xpos + b) the flux is the sum of the three aperture pixels
(|y - ypos| <= 1) minus three times the mean of the four background pixels
(3 <= |y - ypos| <= 4). The arithmetic is a native ``transform`` over the
cutout array; only the 1-D spectrum is exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slitflow.operators.frames import WINDOW_HALF, WINDOW_LENGTH


def spectrum_array(window: str = "window", length: int = WINDOW_LENGTH, half: int = WINDOW_HALF) -> Column:
    """flux array<double> of ``length`` bins from a row-major cutout of rows ypos-half..ypos+half."""
    center = half * length
    ap = [center - length, center, center + length]
    bg = [0, length, (2 * half - 1) * length, 2 * half * length]
    aperture = " + ".join(f"{window}[{o} + b]" for o in ap)
    background = " + ".join(f"{window}[{o} + b]" for o in bg)
    return F.expr(f"transform(sequence(0, {length - 1}), b -> ({aperture}) - 3 * (({background}) / 4))")


def aperture_pixels(window: str = "window", length: int = WINDOW_LENGTH, half: int = WINDOW_HALF) -> Column:
    """The cutout's pixels with |y - ypos| <= 1."""
    return F.slice(F.col(window), (half - 1) * length + 1, 3 * length)


def background_pixels(window: str = "window", length: int = WINDOW_LENGTH, half: int = WINDOW_HALF) -> Column:
    """The cutout's pixels with 3 <= |y - ypos| <= 4."""
    w = F.col(window)
    return F.concat(F.slice(w, 1, 2 * length), F.slice(w, (2 * half - 1) * length + 1, 2 * length))


def spectra_long(arrays: DataFrame) -> DataFrame:
    """(night, tag, target, flux array) -> one row per bin."""
    return arrays.select("night", "tag", "target",
                         F.posexplode("flux").alias("bin", "flux")).select(
        "night", "tag", "target", F.col("bin").cast("int").alias("bin"), "flux")
