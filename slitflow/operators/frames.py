"""The one Python pass over image bytes.

Image bytes are attached to a narrow table of work items (one per image) by
a broadcast hash join whose build side is checked for size first, so
``content`` is read by the scan and consumed in the same task and never goes
through a shuffle. A ``mapInArrow`` task then decodes each file once and
returns only the products a query asks for: header cards, pixel statistics,
the 9 x 64 extraction cutout, a refined trace, or (for ``decode_frames``)
the whole pixel array. Everything downstream is built-in Spark expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.functions import fits
from slitflow.session import bound_batches, materialize, materialize_observed
from slitflow.sources.files import FILES_PER_TASK, StoredFile, open_filesystem

# Extraction window: 64 bins along x, rows ypos-4 .. ypos+4.
WINDOW_LENGTH = 64
WINDOW_HALF = 4
# Largest work-item table (estimated bytes) broadcast in one piece.
BROADCAST_LIMIT_BYTES = 512 * 1024 * 1024
# A scan of more files than this is not narrowed by their names.
FILES_LISTED = 1_000
# Output batches are flushed at about this many pixel values.
FLUSH_VALUES = 4 * 1024 * 1024

CARD_TYPE = T.ArrayType(T.StructType([
    T.StructField("card_no", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("value", T.StringType()),
]))

PRODUCTS = {
    "base": [
        T.StructField("header_ok", T.BooleanType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("bitpix", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ],
    "cards": [T.StructField("cards", CARD_TYPE)],
    "pixels": [T.StructField("pixels", T.ArrayType(T.DoubleType()))],
    "window": [
        T.StructField("in_bounds", T.BooleanType()),
        T.StructField("window", T.ArrayType(T.DoubleType())),
    ],
    "stats": [
        T.StructField("n_pixels", T.LongType()),
        T.StructField("n_nan", T.LongType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("mean_value", T.DoubleType()),
        T.StructField("median_value", T.DoubleType()),
    ],
    "trace": [
        T.StructField("refined_ypos", T.IntegerType()),
        T.StructField("centroid", T.DoubleType()),
        T.StructField("rounds", T.IntegerType()),
    ],
    # Position and cutout of the brightest spectrum, where the given position has none.
    "located": [
        T.StructField("located_xpos", T.IntegerType()),
        T.StructField("located_ypos", T.IntegerType()),
        T.StructField("located_window", T.ArrayType(T.DoubleType())),
    ],
    # What the header promises, also for files that are cut short.
    "check": [
        T.StructField("state", T.StringType()),
        T.StructField("stated_bitpix", T.IntegerType()),
        T.StructField("stated_width", T.IntegerType()),
        T.StructField("stated_height", T.IntegerType()),
    ],
}
EXTRA_PRODUCTS = ("cards", "pixels", "window", "stats", "trace", "located", "check")


def ship_code() -> None:
    """Pickle this package by value so executors need not have it installed."""
    from pyspark import cloudpickle

    import slitflow
    cloudpickle.register_pickle_by_value(slitflow)


def estimated_bytes(df: DataFrame) -> int:
    """Upper estimate of a small table's size in a broadcast: strings plus 64 bytes a row."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    size = F.sum(F.lit(64) + sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in strings), F.lit(0)))
    return int(df.agg(size).first()[0] or 0)


def _broadcast_join(payload: DataFrame, small: DataFrame, keys: list[str], limit_bytes: int,
                    estimate: int | None = None) -> DataFrame:
    """payload JOIN small on keys, never shuffling payload.

    ``small`` is broadcast whole when its estimated size is within
    ``limit_bytes``; otherwise it is cut into hash slices of the keys that
    each fit, and each slice is broadcast against the matching slice of
    ``payload`` (which is then scanned once per slice).
    """
    est = estimated_bytes(small) if estimate is None else estimate
    slices = max(1, int(math.ceil(est / limit_bytes)))
    if slices == 1:
        return payload.join(F.broadcast(small), keys, "inner")
    bucket = F.pmod(F.xxhash64(*keys), F.lit(slices))
    parts = [payload.where(bucket == i).join(F.broadcast(small.where(bucket == i)), keys, "inner")
             for i in range(slices)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _wanted_files(raw: DataFrame, keyed: DataFrame) -> DataFrame:
    """``raw`` without the Parquet files that hold no wanted record, if the wanted ones are few enough to list."""
    files = [r[0] for r in keyed.select("delivery_file").distinct().take(FILES_LISTED + 1)]
    return raw if len(files) > FILES_LISTED else raw.where(F.col("delivery_file").isin(files))


def attach_content(work: DataFrame, raw: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES,
                   stage_work: bool = True) -> tuple[DataFrame, bool]:
    """Join image bytes to work items without shuffling the bytes.

    Returns (rows, unique). When the work items carry a ``copy`` (a delivery
    record chosen among identical copies) and ``raw`` carries delivery ids,
    the join is on that record, so each image gets exactly one row
    (unique=True). Otherwise it is on (path, modification_time) and identical
    copies all match (unique=False).

    The work items are first written to the checkpoint folder (unless ``stage_work`` is false
    because the caller already did), so the metadata pipeline runs once and
    a lost executor during the long decoding stage never recomputes it. They
    are broadcast when their estimated size is within ``limit_bytes``;
    otherwise they are cut into hash slices of path that each fit, and every
    slice is broadcast against the matching slice of the raw scan: the bytes
    are re-scanned once per slice but still never shuffled.
    """
    if stage_work:
        work = materialize(work, "work")
    by_copy = ("copy" in work.columns and "delivery_row" in raw.columns
               and "delivery_file" in raw.columns)
    if by_copy:
        work = work.select("*", F.col("copy.delivery_file").alias("delivery_file"),
                           F.col("copy.delivery_row").alias("delivery_row")).drop("copy")
        keys = ["delivery_file", "delivery_row"]
        payload = _wanted_files(raw, work).select(*keys, "content")
    else:
        work = work.drop("copy")
        keys = ["path", "modification_time"]
        payload = raw.select(*keys, "content")
    out = _broadcast_join(payload, work, keys, limit_bytes)
    if by_copy:
        out = out.drop("delivery_file", "delivery_row")
    return out, by_copy


def decode_work(work: DataFrame, raw: DataFrame, want, min_axes: int = 2,
                stage_work: bool = True, limit_bytes: int = BROADCAST_LIMIT_BYTES,
                estimate: int | None = None) -> DataFrame:
    """Decode the newest bytes of each work item once into the ``want`` products.

    When each image's delivery record is known, only that record's id and the
    window position are broadcast to the raw scan; the rest of the work item
    (names, logbook context) joins back onto the small decoded rows by that
    id. The broadcast then stays near 100 bytes per image however much
    context a job carries. Without record ids, identical copies are removed
    after decoding, when the rows are small. ``estimate`` is the broadcast
    size when the caller already measured it; otherwise it is measured here.

    If ``raw`` is a listing without contents, the files are opened by path.
    """
    if "content" not in raw.columns:
        return decode_files(materialize(work, "work") if stage_work else work, want, min_axes)
    has_ids = ("copy" in work.columns and "delivery_row" in raw.columns
               and "delivery_file" in raw.columns)
    if stage_work and has_ids and estimate is None:
        # Stage the work list and measure its broadcast size in the same job.
        work, metrics = materialize_observed(
            work, "work", [F.sum(F.lit(64) + F.coalesce(F.octet_length(F.col("copy.delivery_file")),
                                                       F.lit(0))).alias("bytes")])
        estimate = int(metrics.get("bytes") or 0)
        stage_work = False
    elif stage_work:
        work = materialize(work, "work")
        stage_work = False
    if not has_ids:
        rows, _ = attach_content(work, raw, limit_bytes, stage_work)
        return frame_products(rows, want, min_axes=min_axes).dropDuplicates(["path", "modification_time"])
    keyed = work.select("*", F.col("copy.delivery_file").alias("delivery_file"),
                        F.col("copy.delivery_row").alias("delivery_row")).drop("copy")
    pos = [c for c in ("xpos", "ypos") if c in keyed.columns]
    payload = _wanted_files(raw, keyed).select("delivery_file", "delivery_row", "content")
    if "pixels" in want:
        # Whole frames never take part in a join after decoding, which could shuffle them.
        rows = _broadcast_join(payload, keyed, ["delivery_file", "delivery_row"], limit_bytes)
        return frame_products(rows, want, min_axes=min_axes).drop("delivery_file", "delivery_row")
    slim = keyed.select("delivery_file", "delivery_row", *pos)
    rows = _broadcast_join(payload, slim, ["delivery_file", "delivery_row"], limit_bytes, estimate)
    products = frame_products(rows, want, min_axes=min_axes)
    return (products.join(keyed.drop(*pos), ["delivery_file", "delivery_row"])
            .drop("delivery_file", "delivery_row"))


def decode_files(work: DataFrame, want, min_axes: int = 2) -> DataFrame:
    """Open the file of each work item and decode it into the ``want`` products.

    Only the work items' files are opened. Headers and extraction windows are
    read as ranges, so a large frame costs a few KB unless whole frames are wanted.
    """
    tasks = max(1, math.ceil(work.count() / FILES_PER_TASK))
    return frame_products(work.drop("copy").repartition(tasks), want, content_col=None, min_axes=min_axes)


def _list_array(arrays, value_type):
    import pyarrow as pa

    lengths = np.fromiter((0 if a is None else len(a) for a in arrays), dtype=np.int64, count=len(arrays))
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    present = [a for a in arrays if a is not None]
    if present:
        values = np.concatenate([np.asarray(a, dtype=value_type) for a in present])
    else:
        values = np.zeros(0, dtype=value_type)
    mask = pa.array([a is None for a in arrays], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=mask)


TRACE_ROUNDS = 10


def refine_trace(pixels: np.ndarray, xpos: int, ypos: int, length: int = WINDOW_LENGTH,
                 max_rounds: int = TRACE_ROUNDS, row0: int = 0, height: int | None = None):
    """Iterative background-subtracted centroid of the trace row.

    ``pixels`` holds frame rows row0, row0+1, ... (a band is enough: each
    round moves at most two rows); ``height`` is the full frame height.
    Returns (refined_ypos, centroid or None, rounds).
    """
    height = pixels.shape[0] + row0 if height is None else height
    cols = pixels[:, xpos:xpos + length]
    y = ypos
    centroid = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        rows = np.arange(y - 4, y + 5)
        block = cols[y - 4 - row0:y + 5 - row0, :]
        keep = ~np.isnan(block).any(axis=0)
        block = block[:, keep]
        bg = (block[0] + block[1] + block[7] + block[8]) / 4.0
        core = block[2:7]
        w = np.maximum(core - bg, 0.0)
        total = float(w.sum())
        if total == 0.0:
            centroid = None
            break
        centroid = float((w * rows[2:7, None]).sum()) / total
        nxt = int(math.floor(centroid + 0.5))
        if nxt - 4 < 0 or nxt + 4 > height - 1:
            break
        if nxt == y:
            break
        y = nxt
    return y, centroid, rounds


def locate_spectrum(pixels: np.ndarray, length: int = WINDOW_LENGTH, half: int = WINDOW_HALF) -> tuple[int, int] | None:
    """Position (x, y) of the brightest spectrum of a frame, or None if no window fits.

    The row is the one whose best window has the largest median flux, and the column the window with
    the largest sum in that row. The first of equal ones counts; non-finite fluxes count as 0.
    """
    height, width = pixels.shape
    if height < 2 * half + 1 or width < length:
        return None
    best, position = -np.inf, None
    for y in range(half, height - half):
        with np.errstate(invalid="ignore", over="ignore"):
            aperture = pixels[y - 1] + pixels[y] + pixels[y + 1]
            sky = pixels[y - half] + pixels[y - half + 1] + pixels[y + half - 1] + pixels[y + half]
            flux = aperture - 3 * (sky / 4)
        flux = np.where(np.isfinite(flux), flux, 0.0)
        if np.count_nonzero(flux > best) < length // 2:
            continue  # too few bright pixels for a larger median
        windows = np.lib.stride_tricks.sliding_window_view(flux, length)
        middle = np.partition(windows, (length // 2 - 1, length // 2), axis=1)[:, length // 2 - 1:length // 2 + 1]
        median = float(middle.mean(axis=1).max())
        if median > best:
            best, position = median, (int(windows.sum(axis=1).argmax()), y)
    return position


def _cards_list(cards):
    return [{"card_no": no, "keyword": key, "value": value}
            for no, key, value in fits.keyword_values(cards)]


def _products_fn(in_names, content_name, want, has_pos, length, half, min_axes):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            content = batch.column(content_name or "path")
            xs = batch.column("xpos").to_pylist() if has_pos else None
            ys = batch.column("ypos").to_pylist() if has_pos else None
            out = {name: [] for name in ("header_ok", "valid", "bitpix", "width", "height")}
            extra: dict[str, list] = {}
            for key in EXTRA_PRODUCTS:
                if key in want:
                    for f in PRODUCTS[key]:
                        extra[f.name] = []
            start = 0
            pending = 0

            def flush(stop):
                cols = [batch.column(n).slice(start, stop - start) for n in in_names]
                arrays = cols + [
                    pa.array(out["header_ok"], pa.bool_()),
                    pa.array(out["valid"], pa.bool_()),
                    pa.array(out["bitpix"], pa.int32()),
                    pa.array(out["width"], pa.int32()),
                    pa.array(out["height"], pa.int32()),
                ]
                names = list(in_names) + ["header_ok", "valid", "bitpix", "width", "height"]
                if "cards" in want:
                    arrays.append(pa.array(extra["cards"], type=pa.list_(pa.struct([
                        ("card_no", pa.int32()), ("keyword", pa.string()), ("value", pa.string())]))))
                    names.append("cards")
                if "pixels" in want:
                    arrays.append(_list_array(extra["pixels"], np.float64))
                    names.append("pixels")
                if "window" in want:
                    arrays.append(pa.array(extra["in_bounds"], pa.bool_()))
                    arrays.append(_list_array(extra["window"], np.float64))
                    names += ["in_bounds", "window"]
                if "stats" in want:
                    arrays.append(pa.array(extra["n_pixels"], pa.int64()))
                    arrays.append(pa.array(extra["n_nan"], pa.int64()))
                    for n in ("min_value", "max_value", "mean_value", "median_value"):
                        arrays.append(pa.array(extra[n], pa.float64()))
                    names += ["n_pixels", "n_nan", "min_value", "max_value", "mean_value", "median_value"]
                if "trace" in want:
                    arrays.append(pa.array(extra["refined_ypos"], pa.int32()))
                    arrays.append(pa.array(extra["centroid"], pa.float64()))
                    arrays.append(pa.array(extra["rounds"], pa.int32()))
                    names += ["refined_ypos", "centroid", "rounds"]
                if "located" in want:
                    arrays.append(pa.array(extra["located_xpos"], pa.int32()))
                    arrays.append(pa.array(extra["located_ypos"], pa.int32()))
                    arrays.append(_list_array(extra["located_window"], np.float64))
                    names += ["located_xpos", "located_ypos", "located_window"]
                if "check" in want:
                    arrays.append(pa.array(extra["state"], pa.string()))
                    for n in ("stated_bitpix", "stated_width", "stated_height"):
                        arrays.append(pa.array(extra[n], pa.int32()))
                    names += ["state", "stated_bitpix", "stated_width", "stated_height"]
                for lst in out.values():
                    lst.clear()
                for lst in extra.values():
                    lst.clear()
                return pa.RecordBatch.from_arrays(arrays, names=names)

            whole = bool(want & {"pixels", "stats"})
            for i in range(batch.num_rows):
                if not content[i].is_valid:
                    buf = None
                elif content_name:
                    buf = content[i].as_buffer()
                else:
                    buf = StoredFile(*open_filesystem(content[i].as_py()))
                frame = fits.decode(buf, min_axes=min_axes) if buf is not None else None
                valid = frame is not None and frame.valid
                out["header_ok"].append(frame is not None)
                out["valid"].append(valid)
                out["bitpix"].append(frame.bitpix if valid else None)
                out["width"].append(frame.shape[-1] if valid else None)
                out["height"].append(frame.shape[0] if valid and len(frame.shape) == 2 else None)
                pix = frame.pixels if valid and whole else None
                if "cards" in want:
                    extra["cards"].append(_cards_list(frame.cards) if frame is not None else None)
                if "pixels" in want:
                    extra["pixels"].append(pix.ravel() if pix is not None else None)
                    pending += pix.size if pix is not None else 0
                x = xs[i] if has_pos else None
                y = ys[i] if has_pos else None
                inside = None
                if valid and x is not None and y is not None and len(frame.shape) == 2:
                    h, w = frame.shape
                    inside = x >= 0 and x + length - 1 <= w - 1 and y - half >= 0 and y + half <= h - 1
                if "window" in want:
                    extra["in_bounds"].append(inside)
                    extra["window"].append(frame.rows(y - half, y + half + 1)[:, x:x + length].ravel()
                                           if inside else None)
                if "stats" in want:
                    if pix is None:
                        for n in ("n_pixels", "n_nan", "min_value", "max_value", "mean_value", "median_value"):
                            extra[n].append(None)
                    else:
                        flat = pix.ravel()
                        nan = np.isnan(flat)
                        good = flat[~nan]
                        extra["n_pixels"].append(int(flat.size))
                        extra["n_nan"].append(int(nan.sum()))
                        if good.size:
                            extra["min_value"].append(float(good.min()))
                            extra["max_value"].append(float(good.max()))
                            extra["mean_value"].append(float(good.mean()))
                            extra["median_value"].append(float(np.median(good)))
                        else:
                            for n in ("min_value", "max_value", "mean_value", "median_value"):
                                extra[n].append(None)
                if "trace" in want:
                    if inside:
                        reach = 4 + 2 * TRACE_ROUNDS
                        row0 = max(0, y - reach)
                        band = frame.rows(row0, y + reach + 1)
                        ry, c, r = refine_trace(band, x, y, length, row0=row0, height=frame.shape[0])
                        extra["refined_ypos"].append(ry)
                        extra["centroid"].append(c)
                        extra["rounds"].append(r)
                    else:
                        extra["refined_ypos"].append(None)
                        extra["centroid"].append(None)
                        extra["rounds"].append(None)
                if "located" in want:
                    at = (x, y) if inside else None
                    if at is None and valid and len(frame.shape) == 2:
                        at = locate_spectrum(frame.pixels, length, half)
                    extra["located_xpos"].append(at and at[0])
                    extra["located_ypos"].append(at and at[1])
                    extra["located_window"].append(
                        at and frame.rows(at[1] - half, at[1] + half + 1)[:, at[0]:at[0] + length].ravel())
                if "check" in want:
                    stated = frame is not None and frame.shape is not None
                    extra["state"].append("no_header" if frame is None else "complete" if valid
                                          else "cut" if stated else "no_image")
                    extra["stated_bitpix"].append(frame.bitpix if stated else None)
                    extra["stated_width"].append(frame.shape[-1] if stated else None)
                    extra["stated_height"].append(frame.shape[0] if stated else None)
                if not content_name and buf is not None:
                    buf.close()
                if pending >= FLUSH_VALUES:
                    yield flush(i + 1)
                    start = i + 1
                    pending = 0
            if start < batch.num_rows or batch.num_rows == 0:
                yield flush(batch.num_rows)

    return run


def frame_products(df: DataFrame, want: set[str] | frozenset[str], length: int = WINDOW_LENGTH,
                   half: int = WINDOW_HALF, content_col: str | None = "content", min_axes: int = 2) -> DataFrame:
    """Decode ``content`` once per row and add the requested products.

    ``want`` picks among 'cards', 'pixels', 'window', 'stats', 'trace', 'located' and
    'check'; the base columns header_ok, valid, bitpix, width and height are always
    added. 'window' and 'trace' use the row's ``xpos`` and ``ypos`` when
    present (null positions give null products); 'located' searches the frame
    where no window fits there. ``content`` is dropped;
    without a content column, the file at ``path`` is opened instead.
    """
    ship_code()
    bound_batches(df.sparkSession)
    want = set(want)
    in_fields = [f for f in df.schema.fields if f.name != content_col]
    schema = T.StructType(in_fields + PRODUCTS["base"]
                          + [f for k in EXTRA_PRODUCTS
                             if k in want for f in PRODUCTS[k]])
    has_pos = "xpos" in df.columns and "ypos" in df.columns
    fn = _products_fn([f.name for f in in_fields], content_col, want, has_pos, length, half, min_axes)
    return df.mapInArrow(fn, schema)
