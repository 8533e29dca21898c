"""Plain-Python restatement of the campaign rules, used as the tests' oracle.

Written independently of the library: it reads the Parquet tables with
PyArrow, walks rows in loops and decodes FITS bytes with ``struct``. It is
slow and single-threaded on purpose; it only has to be obviously right.
"""

from __future__ import annotations

import math
import re
import struct
from collections import defaultdict

import pyarrow.parquet as pq

ROOT = "hdfs://store.invalid:8020/campaigns/ctx2017"
NULLS = {"", "-", "?", "nan"}
FIELDS = ["tag", "date_obs", "target", "xpos", "ypos", "exptime", "airmass",
          "filter", "disperser", "seeing", "skip", "comment"]


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# Listing -------------------------------------------------------------------

def newest_versions(raw):
    out = {}
    for r in raw:
        p = r["path"]
        cur = out.get(p)
        if cur is None or r["modification_time"] > cur["modification_time"]:
            out[p] = r
    return out


def split_path(path, root=ROOT):
    prefix = root + "/"
    if not path.startswith(prefix):
        return None
    rest = path[len(prefix):]
    parts = rest.split("/")
    if len(parts) != 2 or not re.fullmatch(r"[0-9]{8}", parts[0]) or parts[1] == "":
        return None
    return parts[0], parts[1]


def reason(path, length, root=ROOT):
    sp = split_path(path, root)
    if sp is None:
        return "wrong_place"
    if not sp[1].endswith(".fits"):
        return "not_fits"
    if sp[1].startswith("_"):
        return "hidden"
    if length <= 0:
        return "empty"
    return None


def campaign(raw, root=ROOT):
    """(night, tag) -> newest raw row of each campaign image."""
    out = {}
    for p, r in newest_versions(raw).items():
        if reason(p, r["length"], root) is None:
            out[split_path(p, root)] = r
    return out


# Logbook -------------------------------------------------------------------

def clean(v):
    if v is None:
        return None
    t = v.strip()
    return None if t.lower() in NULLS else t


def number(v):
    if v is None:
        return None
    try:
        return float(v)
    except ValueError:
        return None


def integral(v):
    f = number(v)
    if f is None or math.isnan(f) or math.isinf(f) or f != math.floor(f) or abs(f) >= 2 ** 31:
        return None
    return int(f)


def logbook(folder):
    """tag -> typed line; raises on contradictory lines."""
    lines = {tuple(clean(r[c]) for c in FIELDS) for r in rows(folder, "logbook")}
    by_tag = {}
    for line in lines:
        rec = dict(zip(FIELDS, line))
        if rec["tag"] is None:
            continue
        if rec["tag"] in by_tag:
            raise ValueError("conflicting lines for " + rec["tag"])
        by_tag[rec["tag"]] = rec
    out = {}
    for tag, rec in by_tag.items():
        out[tag] = {
            "target": rec["target"], "xpos": integral(rec["xpos"]), "ypos": integral(rec["ypos"]),
            "exptime": number(rec["exptime"]), "airmass": number(rec["airmass"]),
            "seeing": number(rec["seeing"]), "skip": rec["skip"] == "1",
            "filter": rec["filter"], "disperser": rec["disperser"], "text": rec,
        }
    return out


def key(name):
    return re.sub(r"\s+", "", name).upper()


def catalog(folder):
    index = {}
    for t in rows(folder, "targets"):
        for n in [t["target"]] + list(t["aliases"]):
            k = key(n)
            if k not in index or t["target"] < index[k]:
                index[k] = t["target"]
    return index


# FITS ------------------------------------------------------------------------

FORMATS = {8: "B", 16: "h", 32: "i", 64: "q", -32: "f", -64: "d"}


def parse_header(data):
    cards = []
    pos = 0
    while pos + 2880 <= len(data):
        block = data[pos:pos + 2880]
        if any(b < 32 or b > 126 for b in block):
            return None
        for i in range(36):
            card = block[80 * i:80 * i + 80].decode("ascii")
            if card[:8].strip() == "END":
                return cards, pos + 2880
            cards.append(card)
        pos += 2880
    return None


def value_of(card):
    if card[8:10] != "= ":
        return None
    s = card[10:].strip()
    if s.startswith("'"):
        out, i = "", 1
        while i < len(s):
            if s[i] == "'":
                if s[i + 1:i + 2] == "'":
                    out += "'"
                    i += 2
                    continue
                break
            out += s[i]
            i += 1
        return out.rstrip()
    return s.split("/")[0].strip()


def decode(data, naxes=(2,)):
    """None for an unreadable header; else dict with valid, cards and pixel rows."""
    h = parse_header(data)
    if h is None:
        return None
    cards, start = h
    kv = {}
    for c in cards:
        v = value_of(c)
        if v is not None:
            kv.setdefault(c[:8].strip(), v)
    res = {"cards": cards, "kv": kv, "valid": False}
    try:
        bitpix, naxis = int(kv["BITPIX"]), int(kv["NAXIS"])
        dims = [int(kv[f"NAXIS{i + 1}"]) for i in range(naxis)]
    except (KeyError, ValueError):
        return res
    if bitpix not in FORMATS or naxis not in naxes or any(d <= 0 for d in dims):
        return res
    n = 1
    for d in dims:
        n *= d
    size = abs(bitpix) // 8
    if len(data) - start < n * size:
        return res
    zero, scale = float(kv.get("BZERO", 0)), float(kv.get("BSCALE", 1))
    stored = struct.unpack(">" + FORMATS[bitpix] * n, data[start:start + n * size])
    values = [zero + scale * v for v in stored]
    res.update(valid=True, bitpix=bitpix, width=dims[0], height=dims[1] if naxis > 1 else None,
               values=values)
    return res


def pixel(frame, y, x):
    return frame["values"][y * frame["width"] + x]


# The campaign job ----------------------------------------------------------------

def outcomes(folder, root=ROOT):
    """(night, tag) -> dict(status, flux or None, target, image row, log row)."""
    raw = rows(folder, "raw_frames")
    log = logbook(folder)
    cat = catalog(folder)
    out = {}
    for (night, tag), r in campaign(raw, root).items():
        line = log.get(tag)
        rec = {"path": r["path"], "flux": None, "target": None, "line": line, "raw": r}
        usable = (line is not None and not line["skip"] and line["target"] is not None
                  and line["xpos"] is not None and line["ypos"] is not None)
        if not usable:
            rec["status"] = "skipped"
        else:
            frame = decode(r["content"])
            match = cat.get(key(line["target"]))
            x0, y0 = line["xpos"], line["ypos"]
            if frame is None or not frame["valid"]:
                rec["status"] = "value_error"
            elif match is None:
                rec["status"] = "remote_error"
            elif x0 < 0 or x0 + 63 >= frame["width"] or y0 - 4 < 0 or y0 + 4 >= frame["height"]:
                rec["status"] = "index_error"
            else:
                rec["status"] = "ok"
                rec["target"] = match
                rec["frame"] = frame
                flux = []
                for b in range(64):
                    x = x0 + b
                    ap = pixel(frame, y0 - 1, x) + pixel(frame, y0, x) + pixel(frame, y0 + 1, x)
                    bg = (pixel(frame, y0 - 4, x) + pixel(frame, y0 - 3, x)
                          + pixel(frame, y0 + 3, x) + pixel(frame, y0 + 4, x)) / 4
                    flux.append(ap - 3 * bg)
                rec["flux"] = flux
        out[(night, tag)] = rec
    return out


def summary(recs):
    st = [r["status"] for r in recs]
    return {
        "n_found": len(st), "n_processed": sum(s != "skipped" for s in st),
        "n_good": st.count("ok"), "n_index": st.count("index_error"),
        "n_value": st.count("value_error"), "n_remote": st.count("remote_error"),
    }


def by_night(outs):
    groups = defaultdict(list)
    for (night, _), rec in outs.items():
        groups[night].append(rec)
    return groups
