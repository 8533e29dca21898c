"""Night-partitioned Parquet tables for outcomes and spectra.

Writes go through Spark's commit protocol, so a stopped write leaves the
previous contents of each night in place. There are two ways to change a
table. A run over whole nights replaces those nights' partitions. A change of
single images appends their new rows under a higher ``change`` number, or a
mark that says the image has none left; nothing that is stored is rewritten,
and readers keep each image's newest rows. ``compact`` removes what has been
superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.session import materialize

CHANGE = T.StructField("change", T.LongType())


def write_by_night(df: DataFrame, path: str, replace: str = "nights") -> None:
    """Write ``df`` partitioned by night.

    replace='nights' overwrites only the nights present in ``df``;
    replace='all' replaces the whole table.
    """
    if replace not in ("nights", "all"):
        raise ValueError("replace must be 'nights' or 'all'")
    # Rebalance clusters rows by night (few files per night) while AQE splits
    # a hot night across several tasks instead of writing it from one.
    writer = df.hint("rebalance", "night").write.mode("overwrite").partitionBy("night")
    if replace == "nights":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def read_by_night(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a night-partitioned table back; night stays an eight-digit string, and night marks are left out."""
    rows = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return rows.where(F.col("tag").isNotNull()) if "tag" in rows.columns else rows


def with_night_marks(rows: DataFrame, nights: DataFrame) -> DataFrame:
    """Add an empty row for each night, so that nights without rows are replaced too."""
    blank = [F.col("night") if f.name == "night" else F.lit(None).cast(f.dataType).alias(f.name)
             for f in rows.schema.fields]
    return rows.unionByName(nights.select("night").distinct().select(*blank))


def append_images(rows: DataFrame, removed: DataFrame, path: str, change: int) -> None:
    """Append the new rows of some images, and marks for the images of ``removed``, which have none left."""
    marks = removed.select("night", "tag")
    new = rows.unionByName(marks, allowMissingColumns=True).withColumn("change", F.lit(change).cast("long"))
    new.hint("rebalance", "night").write.mode("append").partitionBy("night").parquet(path)


def read_images(spark: SparkSession, path: str, schema: T.StructType, present: str) -> DataFrame:
    """The newest rows of each image; ``present`` is a column that is null only in marks.

    Only images that were changed take part in the join, so an unchanged table is
    read as it is, but for a look at its keys.
    """
    stored = (read_by_night(spark, path, T.StructType([*schema.fields, CHANGE]))
              .withColumn("change", F.coalesce("change", F.lit(0))))
    changed = (stored.groupBy("night", "tag").agg(F.max("change").alias("newest"), F.min("change").alias("oldest"))
               .where("newest > oldest").drop("oldest"))
    current = F.col("newest").isNull() | (F.col("change") == F.col("newest"))
    return (stored.join(changed, ["night", "tag"], "left").where(current & F.col(present).isNotNull())
            .select(*schema.fieldNames()))


def next_change(spark: SparkSession, *paths: str) -> int:
    """A change number above all that the tables hold."""
    schema = T.StructType([CHANGE])
    return 1 + max(spark.read.schema(schema).parquet(p).agg(F.coalesce(F.max("change"), F.lit(0))).first()[0]
                   for p in paths)


def compact(spark: SparkSession, path: str, schema: T.StructType, present: str, nights: list[str]) -> None:
    """Rewrite the given nights with the newest rows of each image only."""
    listed = F.col("night").isin(list(nights))
    rows = materialize(read_images(spark, path, schema, present).where(listed), "compacted")
    write_by_night(with_night_marks(rows, spark.createDataFrame([(n,) for n in nights], "night string")), path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a small unpartitioned table (such as a run summary)."""
    df.write.mode("overwrite").parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: str | None = None) -> None:
    """Create an empty table at ``path`` unless one is already there."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
