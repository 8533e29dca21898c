"""Text quality from how well a text compresses against good and bad examples.

Two zstandard dictionaries are trained, one from labelled good texts and one
from bad ones. A text that resembles the good examples compresses better with
their dictionary. The difference of the two compressed sizes, relative to the
text's length, and the compressed size itself (text that repeats itself shrinks
to almost nothing) are turned into a probability by a logistic calibration on
labelled texts that the dictionaries have not seen.

Defined results: null and empty texts have no sizes and get the score of an
average text; repeated rows get equal scores; extra columns
are kept, and a column named like an output is replaced.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.llm.toxicity import OneLabel, balanced_sample, score_column

BLOCK_BYTES = 2_000


@dataclass
class QualityModel:
    """The two dictionaries, the calibration's weights, and the centre and spread of its inputs."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None = None
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    level: int = 3

    def __post_init__(self) -> None:
        self._compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def compressors(self) -> list:
        if self._compressors is None:
            self._compressors = []
            for content in (self.good, self.bad):
                shared = zstandard.ZstdCompressionDict(content)
                shared.precompute_compress(level=self.level)
                self._compressors.append(zstandard.ZstdCompressor(
                    level=self.level, dict_data=shared, write_checksum=False,
                    write_content_size=False, write_dict_id=False))
        return self._compressors

    def sizes(self, texts: list[str]) -> np.ndarray:
        """Bytes of each text, then its compressed bytes with the good and the bad dictionary.

        A text is compressed in blocks of ``BLOCK_BYTES``, all of them, so that
        the dictionaries count equally at its start and its end.
        """
        good, bad = (c.compress for c in self.compressors())
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            data = memoryview(text.encode("utf-8", "surrogatepass"))
            a = b = 0
            for at in range(0, len(data), BLOCK_BYTES):
                block = data[at:at + BLOCK_BYTES]
                a += len(good(block))
                b += len(bad(block))
            out[i] = len(data), a, b
        return out

    def inputs(self, texts: list[str]) -> np.ndarray:
        size, good, bad = self.sizes(texts).T
        length = np.maximum(size, 1)
        difference, ratio = (bad - good) / length, (good + bad) / 2 / length
        x = np.stack([difference, difference / np.maximum(ratio, 1e-3), ratio, ratio ** 2,
                      1 / np.sqrt(np.maximum(size, 20)), difference * ratio], axis=1)
        return x

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -6, 6)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is of good quality."""
        x = self.scaled(self.inputs(texts))
        x[[not t for t in texts]] = 0
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _dictionary(texts: list[str], size: int) -> bytes:
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    samples = [d[i:i + 500] for d in data for i in range(0, len(d), 500)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform samples: use them as they are
        return b"".join(samples)[-size:] or b" " * 8


def _teachable(y: np.ndarray) -> bool:
    """Whether both labels occur both in the dictionaries' part of the sample and in the rest."""
    held = np.arange(len(y)) % 3 == 2
    return all(((y == v) & h).any() for v in (0, 1) for h in (held, ~held))


def fit(texts: list[str], labels: list[int], dictionary_bytes: int = 65_536) -> QualityModel:
    """Train the dictionaries on two thirds of the labelled texts and calibrate on the rest."""
    y = np.asarray(labels)
    held = np.arange(len(y)) % 3 == 2
    if not _teachable(y):
        raise ValueError("the labelled texts need both labels, several times each")
    part = lambda v: [t for t, k, h in zip(texts, y, held, strict=True) if k == v and not h]
    model = QualityModel(_dictionary(part(1), dictionary_bytes), _dictionary(part(0), dictionary_bytes))
    x = model.inputs([t for t, h in zip(texts, held, strict=True) if h])
    y = y[held]
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-9
    x = np.column_stack([model.scaled(x), np.ones(len(x))])
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y).mean())
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((p - y) * balance) + 0.1 * w
        w -= np.linalg.solve((x.T * (p * (1 - p) * balance)) @ x + 0.1 * np.eye(len(w)), slope)
    model.weights = w
    return model


def fit_from_table(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                   doc_id: str = "doc_id", sample_rows: int = 8_000, seed: int = 7, **options) -> QualityModel:
    """Fit to the texts of about ``sample_rows`` labelled documents, drawn evenly over both labels."""
    rows = balanced_sample(docs, labels, label, text, doc_id, sample_rows, seed)
    rows.sort(key=lambda r: hash_order(r["text"]))
    if not _teachable(np.array([r["label"] for r in rows])):
        return OneLabel(rows if len({r["label"] for r in rows}) == 1 else [])
    return fit([r["text"] for r in rows], [r["label"] for r in rows], **options)


def hash_order(text: str) -> int:
    """A fixed shuffling order, so that both labels fall evenly into every part of the sample."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                 score: str = "score") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the whole text is of good quality."""
    return docs.withColumn(score, score_column(model, F.col(text)))
