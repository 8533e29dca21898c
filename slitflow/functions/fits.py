"""FITS primary-HDU codec used inside Arrow tasks.

Only what the campaign needs: a primary header of 80-character cards in
2880-byte blocks, and one- or two-axis data of the standard pixel types.
These are small per-file helpers; Spark decides which files reach them and
runs them in parallel through ``mapInArrow``.
"""

from __future__ import annotations

import math
from urllib.parse import quote

import numpy as np

BLOCK = 2880
CARD = 80
PRINTABLE = bytes(range(0x20, 0x7F))
# A longer string goes on in CONTINUE cards, in pieces that fit even if every character is a quote.
STRING_CHARS, PIECE_CHARS = 68, 33
# Names the keyword whose text is percent-encoded.
ENCODED_CARD = "PCTENC"

# Stored pixel type for each FITS BITPIX value (big-endian).
BITPIX_DTYPES = {
    8: ">u1",
    16: ">i2",
    32: ">i4",
    64: ">i8",
    -32: ">f4",
    -64: ">f8",
}


def _span(content, start: int, stop: int):
    """A range of bytes in memory, or of a stored file (``sources.files.StoredFile``)."""
    return content.span(start, stop) if hasattr(content, "span") else memoryview(content)[start:stop]


def header_cards(content) -> tuple[list[str], int] | None:
    """Return (cards up to but excluding END, data offset) or None.

    The header is read block by block. Every block must be complete and hold
    only printable ASCII; the header ends at the first card whose keyword is
    END and the data start at the next block boundary.
    """
    n = len(content)
    cards: list[str] = []
    offset = 0
    while offset + BLOCK <= n:
        block = bytes(_span(content, offset, offset + BLOCK))
        if block.translate(None, PRINTABLE):
            return None
        text = block.decode("ascii")
        for i in range(0, BLOCK, CARD):
            card = text[i:i + CARD]
            if card[:8].rstrip() == "END":
                return cards, offset + BLOCK
            cards.append(card)
        offset += BLOCK
    return None


def card_value(card: str) -> str | None:
    """Value text of a 'KEYWORD = value / comment' card, or None.

    The value runs up to the first '/' outside quotes and is trimmed. A quoted
    string loses its quotes and trailing spaces, and a doubled quote inside it
    stands for one quote.
    """
    if card[8:10] != "= ":
        return None
    text = card[10:]
    stripped = text.lstrip()
    if stripped.startswith("'"):
        out = []
        i = 1
        while i < len(stripped):
            c = stripped[i]
            if c == "'":
                if i + 1 < len(stripped) and stripped[i + 1] == "'":
                    out.append("'")
                    i += 2
                    continue
                break
            out.append(c)
            i += 1
        return "".join(out).rstrip()
    slash = text.find("/")
    return (text if slash < 0 else text[:slash]).strip()


def keyword_values(cards: list[str]) -> list[tuple[int, str, str]]:
    """(card_no, keyword, value) for each value card, in header order.

    Where the header says so (a LONGSTRN card), a string that ends in '&' goes
    on in the CONTINUE cards right after it.
    """
    out = []
    joins, open_string = any(card.startswith("LONGSTRN= ") for card in cards), False
    for no, card in enumerate(cards):
        if open_string and card.startswith("CONTINUE  '"):
            first, keyword, start = out[-1]
            value = start[:-1] + card_value("CONTINUE= " + card[10:])
            out[-1] = (first, keyword, value)
            open_string = value.endswith("&")
            continue
        value = card_value(card)
        open_string = joins and value is not None and value.endswith("&")
        if value is not None:
            out.append((no, card[:8].rstrip(), value))
    return out


def _as_int(text):
    if text is None:
        return None
    try:
        return int(text)
    except ValueError:
        try:
            f = float(text)
        except ValueError:
            return None
        return int(f) if f.is_integer() else None


def _as_float(text, default):
    if text is None:
        return default
    try:
        return float(text.replace("D", "E"))
    except ValueError:
        return None


class Frame:
    """A decoded primary HDU: header cards, checks, and lazy access to pixels.

    ``pixels`` decodes the whole data array; ``rows(y0, y1)`` decodes only
    rows y0..y1-1 of a two-axis image, which is all an extraction window
    needs from a frame of tens of MB.
    """

    __slots__ = ("cards", "values", "valid", "bitpix", "shape", "_content", "_offset",
                 "_dtype", "_bzero", "_bscale", "_pixels")

    def __init__(self, cards, values, valid, bitpix=None, shape=None, content=None, offset=0,
                 dtype=None, bzero=0.0, bscale=1.0):
        self.cards = cards
        self.values = values
        self.valid = valid
        self.bitpix = bitpix
        self.shape = shape
        self._content = content
        self._offset = offset
        self._dtype = dtype
        self._bzero = bzero
        self._bscale = bscale
        self._pixels = None

    def _physical(self, start: int, count: int) -> np.ndarray:
        first = self._offset + start * self._dtype.itemsize
        stored = np.frombuffer(_span(self._content, first, first + count * self._dtype.itemsize), dtype=self._dtype)
        out = stored.astype(np.float64)
        if self._bscale != 1.0:
            out *= self._bscale
        if self._bzero != 0.0:
            out += self._bzero
        return out

    @property
    def pixels(self) -> np.ndarray | None:
        if not self.valid:
            return None
        if self._pixels is None:
            self._pixels = self._physical(0, int(np.prod(self.shape))).reshape(self.shape)
        return self._pixels

    def rows(self, y0: int, y1: int) -> np.ndarray:
        """Physical values of rows y0..y1-1 (clipped to the frame), shape (rows, width)."""
        height, width = self.shape
        y0, y1 = max(0, y0), min(height, y1)
        if self._pixels is not None:
            return self._pixels[y0:y1]
        return self._physical(y0 * width, max(0, y1 - y0) * width).reshape(-1, width)


def decode(content, max_axes: int = 2, min_axes: int = 2) -> Frame | None:
    """Read and check a FITS primary HDU.

    Returns None when the header is unreadable. Otherwise a Frame whose
    ``valid`` says whether BITPIX, NAXIS, the axis lengths and the data size
    describe an image; if only the data are cut short, it still has a shape. Its pixels hold physical values (BZERO + BSCALE *
    stored) as float64, shaped (NAXIS2, NAXIS1) for two axes, and are decoded
    only when asked for.
    """
    parsed = header_cards(content)
    if parsed is None:
        return None
    cards, data_offset = parsed
    values: dict[str, str] = {}
    for _, key, value in keyword_values(cards):
        values.setdefault(key, value)
    bitpix = _as_int(values.get("BITPIX"))
    naxis = _as_int(values.get("NAXIS"))
    invalid = Frame(cards, values, False)
    if bitpix not in BITPIX_DTYPES or naxis is None or not (min_axes <= naxis <= max_axes):
        return invalid
    dims = [_as_int(values.get(f"NAXIS{i}")) for i in range(1, naxis + 1)]
    if any(d is None or d <= 0 for d in dims):
        return invalid
    bzero = _as_float(values.get("BZERO"), 0.0)
    bscale = _as_float(values.get("BSCALE"), 1.0)
    if bzero is None or bscale is None:
        return invalid
    count = math.prod(dims)
    dtype = np.dtype(BITPIX_DTYPES[bitpix])
    if len(content) - data_offset < count * dtype.itemsize:
        return Frame(cards, values, False, bitpix, tuple(reversed(dims)))
    return Frame(cards, values, True, bitpix, tuple(reversed(dims)), content, data_offset,
                 dtype, bzero, bscale)


def _card(keyword: str, value: str, comment: str = "") -> str:
    text = f"{keyword:<8}= {value:>20}"
    if comment:
        text += f" / {comment}"
    return f"{text:<80}"[:80]


def _string_cards(keyword: str, text: str) -> list[str]:
    """Cards of a string of any length.

    Headers hold printable ASCII only: a text with other characters is written
    percent-encoded, and a card of its own says so.
    """
    if text.encode("utf-8", "surrogatepass").translate(None, PRINTABLE):
        text = quote(text, safe="".join(map(chr, PRINTABLE)).replace("%", ""))
        return [*_string_cards(keyword, text), f"{ENCODED_CARD:<8}= {f"'{keyword}'":<20}".ljust(CARD)]
    quoted = lambda part: "'" + part.replace("'", "''").ljust(8) + "'"
    if len(quoted(text)) <= STRING_CHARS + 2:
        return [f"{keyword:<8}= {quoted(text):<20}".ljust(CARD)]
    parts = [text[i:i + PIECE_CHARS] for i in range(0, len(text), PIECE_CHARS)]
    parts[:-1] = [part + "&" for part in parts[:-1]]
    return [f"{start}{quoted(part)}".ljust(CARD)
            for start, part in zip([f"{keyword:<8}= "] + ["CONTINUE  "] * len(parts), parts)]


def encode_spectrum(flux, obj: str, extra: dict[str, str] | None = None) -> bytes:
    """One-axis BITPIX -64 primary HDU holding ``flux``; OBJECT names the target."""
    data = np.asarray(flux, dtype=">f8")
    cards = [
        _card("SIMPLE", "T", "conforms to FITS standard"),
        _card("BITPIX", "-64"),
        _card("NAXIS", "1"),
        _card("NAXIS1", str(len(data))),
        *_string_cards("OBJECT", obj or ""),
    ]
    for key, value in (extra or {}).items():
        cards += _string_cards(key, value)
    if any(card.startswith("CONTINUE") for card in cards):
        cards.append(_card("LONGSTRN", "'OGIP 1.0'"))
    cards.append("END".ljust(80))
    header = "".join(cards)
    header += " " * (-len(header) % BLOCK)
    body = data.tobytes()
    body += b"\0" * (-len(body) % BLOCK)
    return header.encode("ascii") + body
