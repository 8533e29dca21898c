"""Pack tokenised documents into training sequences of bounded size.

Only a piece's length decides where it can go, and there are no more lengths than
a sequence has tokens. So Spark counts the pieces of each length, and the plan is
made for that small table, whatever the size of the corpus: it says how many
sequences take how many pieces of which lengths. Spark then numbers the pieces of
each length, and a piece's number gives its sequence and its place there.

The plan is a vector best fit. A sequence has three capacities: tokens, documents,
and attention cost (the sum of squared lengths). It starts with the longest piece
left and takes, as long as one fits within every capacity, the piece whose needs
have the largest weighted dot product with what is left of the capacities. A
filled sequence is repeated as often as the counts of its lengths allow.

Defined results: a null text is an empty one, and an empty text is one separator; equal
rows are packed one by one; a piece that exceeds a capacity by itself gets a
sequence of its own; a null length counts as 0; an empty table stays empty.
Columns named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.llm.bpe import with_tokens
from slitflow.session import materialize

# A place in the plan is looked up by length and number together.
NUMBER_BITS = 44


def token_pieces(docs: DataFrame, vocabulary: str, tokens: int = 2048, separator: int = 0,
                 text: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``separator``, and cut only those of more than ``tokens`` ids.

    Returns all columns but the text, with piece (from 0), start (ids before it),
    length, and the packed ids.
    """
    coded = with_tokens(docs, vocabulary, text, "ids", keep_text=False)
    own = [c for c in coded.columns if c not in ("ids", "piece", "start", "length")]
    ended = coded.select(*own, F.concat("ids", F.lit(np.uint32(separator).tobytes())).alias("ids"))
    size = F.octet_length("ids") / 4
    cut = F.transform(F.sequence(F.lit(0), F.ceil(size / tokens).cast("int") - 1), lambda k: F.struct(
        k.alias("piece"), (k.cast("long") * tokens).alias("start"),
        F.least(size - k * tokens, F.lit(tokens)).cast("long").alias("length"),
        F.substr("ids", k * (4 * tokens) + 1, F.lit(4 * tokens)).alias("ids")))
    return ended.select(*own, F.inline(cut))


def best_fit_plan(counts: np.ndarray, documents: int, cost: int,
                  weights: tuple[float, float, float] = (1, 1, 1)) -> np.ndarray:
    """Plan the sequences for ``counts[n]`` pieces of each length n; the last length is the capacity.

    Each row of the result places the pieces of one length in a run of equal
    sequences: length, number of its first piece, first sequence, sequences in the run, offset.
    """
    left = counts.copy()
    length = np.arange(len(counts))
    needs = np.stack([length / max(1, len(counts) - 1), np.full(len(counts), 1 / documents), length ** 2 / cost])
    used, sequence, plan = np.zeros_like(counts), 0, []
    while left.any():
        free, room, taken = left.copy(), np.ones(3), {}
        pick = int(np.flatnonzero(free)[-1])
        while pick >= 0:
            taken[pick] = taken.get(pick, 0) + 1
            free[pick] -= 1
            room -= needs[:, pick]
            fits = np.flatnonzero((free > 0) & (needs <= room[:, None] + 1e-9).all(axis=0))
            pick = int(fits[np.argmax((room * weights) @ needs[:, fits])]) if len(fits) else -1
        times, offset = min(int(left[n]) // m for n, m in taken.items()), 0
        for n, m in taken.items():
            plan.append((n, used[n], sequence, times, offset))
            used[n] += m * times
            left[n] -= m * times
            offset += n * m
        sequence += times
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, tokens: int = 2048, documents: int | None = None, cost: int | None = None,
         weights: tuple[float, float, float] = (1, 1, 1), length: str = "length") -> DataFrame:
    """Add the sequence_id of each piece and its offset there.

    Without ``documents`` and ``cost``, only the tokens limit a sequence. The rows
    are shuffled once, so leave wide columns out and join them afterwards.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Longer pieces share a class beyond the capacity; they are never combined.
    size = F.coalesce(F.col(length), F.lit(0)).cast("long")
    numbered = materialize(pieces.select(*own, F.least(size, F.lit(tokens + 1)).alias("_size"),
                                         F.spark_partition_id().alias("_part"),
                                         F.monotonically_increasing_id().alias("_row")), "pieces")
    sums = numbered.groupBy("_part", "_size").count()
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", "_size", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part", "_size").orderBy("_row")
    numbered = (numbered.withColumn("_inside", F.row_number().over(inside) - 1).join(starts, ["_part", "_size"])
                .select(*own, "_size", (F.col("_start") + F.col("_inside")).alias("_number")))

    counts = np.zeros(tokens + 2, np.int64)
    for row in sums.groupBy("_size").agg(F.sum("count").alias("n")).collect():  # at most tokens + 2 rows
        counts[row["_size"]] = row["n"]
    plan = best_fit_plan(counts[:-1], documents or max(tokens, 1), cost or max(tokens, 1) ** 2, weights)
    alone = int(plan[:, 3].max(initial=0) and (plan[:, 2] + plan[:, 3]).max())
    plan = np.concatenate([plan, [(tokens + 1, 0, alone, max(1, counts[-1]), 0)]])
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    return _placed(numbered, own, plan)


def _placed(numbered: DataFrame, own: list[str], plan: np.ndarray) -> DataFrame:
    """Look every piece up in the plan by its length and number."""
    size, first, sequence, times, offset = plan.T
    keys = (size << NUMBER_BITS) + first
    schema = T.StructType([*numbered.select(*own).schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, number = (batch.column(c).to_numpy() for c in ("_size", "_number"))
            at = np.searchsorted(keys, (n << NUMBER_BITS) + number, side="right") - 1
            turn, within = np.divmod(number - first[at], times[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(sequence[at] + within),
                                              pa.array(offset[at] + turn * n)], schema.names)

    return numbered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """Put the packed ids of each sequence together; returns sequence_id, n_pieces and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.size("parts").cast("long").alias("n_pieces"), joined.alias("ids")))
