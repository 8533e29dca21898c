"""Assign rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; there is no
ring table to keep. Appending a shard moves only the rows that the new shard
takes, about one in the new number of shards.

Defined results: a null key is a key like any other; equal keys share a shard;
null and empty texts have size 1; equal rows get slots of their own; an empty
table stays empty. Columns named like an output are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1_000


def jump_hash(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards`` - 1 for a 64-bit key.

    The bucket jumps forward, each time to a random later one, and the last
    bucket before ``shards`` is the result. Ln(shards) jumps are expected; the
    chance that 100 do not suffice for a million shards is below 1e-40.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    draws = F.transform(F.sequence(F.lit(1), F.lit(min(shards, 100))),
                        lambda i: F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1)

    def jump(state: Column, draw: Column) -> Column:
        landed = F.floor((state["next"] + 1) * F.lit(2.0 ** 31) / draw)
        done = state["next"] >= shards
        return F.struct(F.when(done, state["shard"]).otherwise(state["next"]).alias("shard"),
                        F.when(done, state["next"]).otherwise(landed).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(draws, start, jump, lambda state: state["shard"].cast("int"))


def with_shard(rows: DataFrame, shards: int, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """Add each row's shard; narrow, without a shuffle."""
    return rows.withColumn(shard, jump_hash(F.xxhash64(key), shards))


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are dealt to blocks by hash and numbered within their block; a block
    starts where the blocks before it end. Equal rows are counted before they
    are shuffled, so a row repeated any number of times needs no large task.
    """
    own = [c for c in rows.columns if c != slot]
    counted = rows.groupBy(*own).agg(F.count("*").alias("_copies"))
    blocks = F.greatest(F.ceil(F.lit(rows.count() / ROWS_PER_BLOCK)), F.lit(1))
    counted = counted.withColumn("_block", F.pmod(F.xxhash64(*own), blocks))
    sums = counted.groupBy(F.col(shard).alias("_shard"), F.col("_block").alias("_b")).agg(F.sum("_copies").alias("_n"))
    ahead = Window.partitionBy("_shard").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_shard", "_b", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_block").orderBy(*own).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_start") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    return (counted.join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_block") == F.col("_b")))
            .withColumn("_first", first)
            .select(*own, F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1)).alias(slot)))


def write_shards(rows: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder for each shard; a large shard is split over several files."""
    rows.hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, slot, size (UTF-8 bytes of the text plus 1) and checksum of each document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
                         F.crc32(whole.cast("binary")).alias("text_crc32"))
    return with_shard(with_slots(with_shard(placed, shards)), shards + 1, shard="grown_shard")
