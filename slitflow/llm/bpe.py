"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Reads ``tokenizers`` JSON files whose words end in a marker such as ``</w>``:
lower-cased text, split into words, each word a run of bytes that are merged
pair by pair. The merges of all new words of a batch run together in numpy: the
symbols stand in one flat array, the rank of every neighbouring pair is found by
binary search among the sorted pair keys, and each round merges the best pair of
every word. A word of thousands of letters needs about as many rounds, so it goes
through a queue of its pairs instead. Words already seen by a task are looked up.

Ids are returned packed as little-endian unsigned 32-bit integers. Defined
results: null and empty texts have no ids and decode to the empty text; a text
of any length is encoded whole; repeated rows get equal ids; an empty table stays
empty; columns named like an output are replaced. Characters newer
than the vocabulary library's Unicode tables may be split into words otherwise.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from slitflow.llm.batches import map_texts

REMEMBERED_BYTES = 4_000_000
QUEUED_WORD_BYTES = 2_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Merge table, symbols and word rules of one vocabulary file."""

    def __init__(self, content: str):
        data = json.loads(content)
        model = data["model"]
        ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = np.full(max([*ids.values(), *self.special.values()]) + 1, "", object)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.inner = np.array([ids[c] for c in byte_characters()])
        self.last = np.array([ids[c + end] for c in byte_characters()])

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([ids[p[k]] for p in pairs]) for k in (0, 1))
        made = np.array([ids[a + b] for a, b in pairs])
        self.base = len(self.tokens)
        keys = left * self.base + right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.rank_order], made
        # A round may merge all places of a word's best pair at once only if no
        # rule that uses the new symbol comes earlier in the table.
        born = np.full(self.base, -1)
        born[made] = np.arange(len(made))
        if (np.maximum(born[left], born[right]) >= np.arange(len(made))).any():
            raise ValueError("a merge uses a symbol that a later merge makes")

        steps = data["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.words = regex.compile(pattern)
        # In lower-cased ASCII text the classes are short, and the pattern finds the same words faster.
        for name, members in {r"\p{L}": "a-z", r"\p{N}": "0-9", r"\s": r"\t-\r "}.items():
            pattern = pattern.replace(name, members)
        self.ascii_words = regex.compile(pattern) if r"\p" in pattern else re.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.ranks: dict[int, int] = {}

    def split(self, text: str) -> list[str]:
        """The text's words, normalised, and its special tokens."""
        if self.specials is None or not self.specials.search(text):
            return self._words(text)
        out: list[str] = []
        for k, part in enumerate(self.specials.split(text)):
            out += [part] if k % 2 else self._words(part)
        return out

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            # Letters are lowered one by one, so a sigma at a word's end is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return (self.ascii_words if text.isascii() else self.words).findall(text.lower())

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [self.split(t) for t in texts]
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        self.known |= {t: np.uint32(i).tobytes() for t, i in self.special.items()}
        new = [w for w in set().union(*split) if w not in self.known]
        self.known_bytes += sum(map(len, new))
        for at in range(0, len(new), 20_000):
            self.known |= zip(new[at:at + 20_000], self._merge(new[at:at + 20_000]), strict=True)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _merge_queued(self, data: bytes) -> np.ndarray:
        """Ids of one long word: its pairs wait in a queue by rank, then by place."""
        if not self.ranks:
            self.ranks = dict(zip(self.keys.tolist(), self.rank_order.tolist(), strict=True))
        symbol = [*self.inner[list(data[:-1])].tolist(), int(self.last[data[-1]])]
        after, before = [*range(1, len(symbol)), -1], [*range(-1, len(symbol) - 1)]
        rank_at = lambda i, j: self.ranks.get(symbol[i] * self.base + symbol[j], -1)
        queue = [(r, i, symbol[i], symbol[i + 1]) for i in range(len(symbol) - 1) if (r := rank_at(i, i + 1)) >= 0]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbol[i] != left or j < 0 or symbol[j] != right:
                continue  # one of the two has been merged since
            symbol[i], symbol[j], after[i] = int(self.made[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := rank_at(a, b)) >= 0:
                    heapq.heappush(queue, (r, a, symbol[a], symbol[b]))
        return np.array([s for s in symbol if s >= 0])

    def _merge(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word, by rounds of merges over all of them."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        done_symbols, done_words = [], []
        for k, d in enumerate(data):
            if len(d) > QUEUED_WORD_BYTES:
                done_symbols.append(self._merge_queued(d))
                done_words.append(np.full(len(done_symbols[-1]), k))
                data[k] = b""
        sizes = np.array([len(d) for d in data], int)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbol, word = self.inner[raw], np.repeat(np.arange(len(words)), sizes)
        ends = (np.cumsum(sizes) - 1)[sizes > 0]
        symbol[ends] = self.last[raw[ends]]
        rank = self._ranks(symbol, word, np.arange(len(symbol)))
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = best == len(self.keys)
            if over.any():  # words without a pair left are finished
                done_symbols.append(symbol[over])
                done_words.append(word[over])
                symbol, word, rank, best = symbol[~over], word[~over], rank[~over], best[~over]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            # In a run of overlapping places, such as "aaa", every second one is merged.
            start = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            turn = np.arange(len(hit)) - np.repeat(start, np.diff(np.append(start, len(hit))))
            hit = hit[turn % 2 == 0]
            symbol[hit] = self.made[rank[hit]]
            stay = np.ones(len(symbol), bool)
            stay[hit + 1] = False
            symbol, word, rank = symbol[stay], word[stay], rank[stay]
            # Only pairs with a new symbol have another rank than before.
            hit -= np.arange(len(hit))
            changed = np.concatenate([hit, hit[hit > 0] - 1])
            rank[changed] = self._ranks(symbol, word, changed)
        if not done_symbols:
            return []
        symbol, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        packed = symbol[order].astype("<u4").tobytes()
        cut = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))]) * 4
        return [packed[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)]

    def _ranks(self, symbol: np.ndarray, word: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place; the number of rules where there is none."""
        following = np.minimum(places + 1, len(symbol) - 1)
        key = symbol[places] * self.base + symbol[following]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        pair = (self.keys[at] == key) & (word[places] == word[following]) & (places != following)
        return np.where(pair, self.rank_order[at], len(self.keys))

    def decode(self, packed: Iterable[bytes]) -> list[str]:
        """The tokens of packed ids, joined by blanks; special tokens are kept."""
        return [" ".join(self.tokens[np.frombuffer(p, "<u4")].tolist()) for p in packed]


def with_tokens(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
                decoded: str | None = None, keep_text: bool = True) -> DataFrame:
    """Add the packed ids of each whole text and, if named, their decoded text.

    ``vocabulary`` is the content of a vocabulary file (a few MB at most); it is
    sent to the executors once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: list[str]) -> list[pa.Array]:
        table = _vocabulary(shared)
        packed = table.encode(texts)
        out = [pa.array(packed, pa.binary())]
        return out + [pa.array(table.decode(packed), pa.string())] if decoded else out

    fields = {ids: "binary"} | ({decoded: "string"} if decoded else {})
    return map_texts(docs, text, encode, fields, keep_text)


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(shared) -> Vocabulary:
    """The parsed vocabulary, made once in each Python worker."""
    content = shared.value
    key = hash(content)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(content)
    return _LOADED[key]
