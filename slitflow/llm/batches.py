"""Run numpy code over the texts and groups of a table in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.llm.words import blocks

PIECE_ROWS = 256
BATCH_ROWS = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Hold Arrow batches of texts to ``BATCH_ROWS``, unless the session has a number of its own."""
    name, default = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"
    if spark.conf.get(name) == default:
        spark.conf.set(name, str(BATCH_ROWS))


def map_texts(rows: DataFrame, text: str, function: Callable[[list[str]], list[pa.Array]],
              fields: dict[str, str], keep_text: bool = True) -> DataFrame:
    """Add columns that ``function`` computes from lists of whole texts.

    The function gets at most ``PIECE_ROWS`` texts of about a million characters
    together (a longer text comes alone), null as empty, and returns one array
    for each of ``fields`` (name to SQL type). Columns of those names are replaced.
    """
    bound_batches(rows.sparkSession)
    own = [c for c in rows.columns if c not in fields and (keep_text or c != text)]
    given = rows.select(*own, F.col(text).alias("_text"))
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    schema = T.StructType([*given.drop("_text").schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for at in range(0, batch.num_rows, PIECE_ROWS):
                for first, piece in blocks(texts.slice(at, PIECE_ROWS).to_pylist()):
                    kept = batch.slice(at + first, len(piece)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*kept, *function(piece)], schema.names)

    return given.mapInArrow(run, schema)


def paired_blocks(rows: DataFrame, key: str, item: str, size: int, active: Column | None = None) -> DataFrame:
    """Cut the groups of a table into blocks of about ``size`` rows and bring the blocks together in pairs.

    Returns the rows with _a, _b and _block; the rows of one (key, _a, _b) are
    two blocks, or one if _a = _b, whose members are to be compared. Every two
    members of a group meet in one pair of blocks, however large the group, and
    no task holds more than two blocks. With ``active``, only pairs with at
    least one active member have to meet.
    """
    rows = rows.withColumn("_active", F.lit(True) if active is None else active)
    blocks_of = lambda on: F.ceil(F.count_if(on) / size).alias
    counts = rows.groupBy(F.col(key).alias("_k")).agg(blocks_of(F.col("_active"))("_na"),
                                                      blocks_of(~F.col("_active"))("_np"))
    dealt = F.pmod(F.xxhash64(item), F.when(F.col("_active"), F.col("_na")).otherwise(F.col("_np")))
    placed = (rows.join(counts, F.col(key) == F.col("_k"))
              .withColumn("_block", F.when(F.col("_active"), dealt).otherwise(F.col("_na") + dealt)))
    others = F.when(F.col("_active"), F.col("_na") + F.col("_np")).otherwise(F.col("_na"))
    return (placed.where(others > 0)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
            .withColumns({"_a": F.least("_block", "_other"), "_b": F.greatest("_block", "_other")})
            .drop("_k", "_na", "_np", "_other", "_active"))


def two_blocks(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The two sides of one pair of blocks; the same rows twice if a block meets itself."""
    block = table["_block"]
    return (table.filter(pc.equal(block, table["_a"][0])), table.filter(pc.equal(block, table["_b"][0])))
