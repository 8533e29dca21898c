"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

Every two-word run of a text votes for or against each of 256 bits, with a
weight that grows with the logarithm of its count; the sign of the sum is the
bit. Texts that share much of their wording agree in most bits. Votes are whole
numbers, so equal texts have equal fingerprints on every machine.

Defined results: null and empty texts, and texts without words, get the
all-zero fingerprint; repeated rows get equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slitflow.llm.bagminhash import multisets
from slitflow.llm.batches import map_texts, paired_blocks, two_blocks
from slitflow.llm.words import mix, shingles, words

BITS = 256
TERM_WORDS = 2
_PATTERNS = 4_096
BLOCK_ROWS = 1_024

# A term's hash picks a row of votes and whether to turn them round.
_VOTES = np.unpackbits(mix(np.arange(1, _PATTERNS * BITS // 64 + 1, dtype=np.uint64)).view(np.uint8)).reshape(
    _PATTERNS, BITS) * 2.0 - 1


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text as 64 hexadecimal digits."""
    row, term, count = multisets(*shingles(words(texts), TERM_WORDS))
    weight = (1 + np.floor(np.log2(count))) * np.where(term >> np.uint64(63), 1, -1)
    pattern = (term % np.uint64(_PATTERNS)).astype(np.int64)
    sums = np.bincount(row * _PATTERNS + pattern, weight, len(texts) * _PATTERNS).reshape(len(texts), _PATTERNS)
    return [bits.tobytes().hex() for bits in np.packbits(sums @ _VOTES > 0, axis=1)]


def with_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint",
                     keep_text: bool = True) -> DataFrame:
    """Add the fingerprint of each whole text."""
    return map_texts(docs, text, lambda texts: [pa.array(fingerprints(texts), pa.string())],
                     {fingerprint: "string"}, keep_text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    number = lambda x, k: F.conv(F.substring(x, 8 * k + 1, 8), 16, 10).cast("long")
    different = sum((F.bit_count(number(a, k).bitwiseXOR(number(b, k))) for k in range(BITS // 32)), F.lit(0))
    return 1 - different / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, radius: int = 7, fingerprint: str = "fingerprint") -> DataFrame:
    """All pairs (a, b) of different fingerprints that differ in at most ``radius`` bits.

    The bits are cut into ``radius`` + 1 blocks. Two fingerprints within the
    radius agree in at least one block, so one table is searched for each
    block; a pair is reported from the first block in which it agrees. Rows
    with equal fingerprints are searched once.
    """
    digits = BITS // 4
    cuts = [digits * k // (radius + 1) for k in range(radius + 2)]
    distinct = prints.select(F.col(fingerprint).alias("a")).where("a is not null").distinct()
    tables = distinct.select("a", F.posexplode(F.array(*(
        F.substring("a", low + 1, high - low) for low, high in zip(cuts, cuts[1:], strict=False))))
        .alias("table", "block")).select("a", "table", F.concat_ws(":", "table", "block").alias("key"))

    def compare(rows: pa.Table) -> pa.Table:
        left, right = two_blocks(rows)
        table = rows["table"][0].as_py()
        names = [np.array(t["a"].to_pylist()) for t in (left, right)]
        x, y = (np.frombuffer(bytes.fromhex("".join(n)), np.uint8).reshape(len(n), -1) for n in names)
        letters = [np.array([list(v) for v in n]) for n in names]
        i, j = [], []
        for k in range(len(x)):
            near = np.bitwise_count(x[k] ^ y).sum(axis=1) <= radius
            near &= names[0][k] < names[1] if rows["_a"][0] == rows["_b"][0] else names[0][k] != names[1]
            for low, high in zip(cuts[:table], cuts[1:table + 1], strict=True):
                near &= (letters[0][k, low:high] != letters[1][:, low:high]).any(axis=1)
            i += [names[0][k]] * int(near.sum())
            j += names[1][near].tolist()
        return pa.table({"a": pa.array([min(p) for p in zip(i, j, strict=True)], pa.string()),
                         "b": pa.array([max(p) for p in zip(i, j, strict=True)], pa.string())})

    return (paired_blocks(tables, "key", "a", BLOCK_ROWS).groupBy("key", "_a", "_b")
            .applyInArrow(compare, "a string, b string"))
