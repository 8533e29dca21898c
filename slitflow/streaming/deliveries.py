"""Processing image deliveries as they arrive, with Structured Streaming.

Deliveries (rows in the raw_frames layout) land as Parquet files in a
folder; a file stream picks them up and a ``foreachBatch`` handler keeps
four night- or bucket-partitioned tables current under ``out_dir``:

- ``versions``: newest (modification_time, length) seen per path,
  partitioned by a hash bucket of the path;
- ``outcomes`` and ``spectra``: upserted by (night, tag) as in the batch
  job, so each image reflects its newest version;
- ``summary``: per-night counts, recomputed for the nights a batch touches.

Only paths whose newest version changes are processed, so repeated
deliveries and older versions arriving late change nothing. Every write
replaces whole partitions from a checkpointed merge, which makes replaying a
micro-batch after a failure harmless; the stream's own checkpoint records
which files were consumed, so a restart neither loses nor repeats
deliveries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slitflow import DEFAULT_ROOT, schemas
from slitflow.operators.listing import COPY_TYPE, classify_paths
from slitflow.operators.outcomes import nightly_run_summary
from slitflow.plans.campaign import image_outcomes, outcomes_of, spectra_of
from slitflow.session import materialize
from slitflow.sinks.tables import ensure_table, write_by_night

VERSION_BUCKETS = 64

VERSIONS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])

SUMMARY = T.StructType([T.StructField("night", T.StringType())]
                       + [T.StructField(c, T.LongType()) for c in schemas.SUMMARY_COUNTS])


PARTITIONS = {"versions": "bucket", "outcomes": "night", "spectra": "night", "summary": "night"}


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def ensure_tables(spark: SparkSession, out_dir: str) -> None:
    """Create the stream's tables empty if they do not exist yet."""
    shapes = {"versions": VERSIONS, "outcomes": schemas.OUTCOMES, "spectra": schemas.SPECTRA,
              "summary": SUMMARY}
    for name, path in tables(out_dir).items():
        ensure_table(spark, path, shapes[name], PARTITIONS[name])


def _bucket(col: str = "path"):
    return F.pmod(F.xxhash64(col), F.lit(VERSION_BUCKETS)).cast("int")


def tables(out_dir: str) -> dict[str, str]:
    return {n: os.path.join(out_dir, n) for n in ("versions", "outcomes", "spectra", "summary")}


def apply_deliveries(spark: SparkSession, batch: DataFrame, logbook_text: DataFrame, targets: DataFrame,
                     out_dir: str, root: str = DEFAULT_ROOT) -> None:
    """Fold one batch of deliveries into the tables under ``out_dir``."""
    ensure_tables(spark, out_dir)
    paths = tables(out_dir)
    batch = batch.select(*schemas.RAW_FRAMES.fieldNames())
    incoming = (batch.groupBy("path", "modification_time")
                .agg(F.count(F.lit(1)).alias("n_copies"), F.max("length").alias("length"))
                .groupBy("path")
                .agg(F.max_by(F.struct("modification_time", "length", "n_copies"), "modification_time").alias("v"))
                .select("path", "v.modification_time", "v.length", "v.n_copies", _bucket().alias("bucket")))
    buckets = incoming.select("bucket").distinct()
    stored = _read(spark, paths["versions"], VERSIONS).join(buckets, "bucket", "left_semi")
    changed = materialize(
        incoming.join(stored.select("path", F.col("modification_time").alias("seen")), "path", "left")
        .where(F.col("seen").isNull() | (F.col("modification_time") > F.col("seen")))
        .drop("seen"))

    # Images whose newest version changed: fresh outcomes for those that are
    # campaign images now, removal for those that no longer are.
    classified = classify_paths(changed.withColumn("copy", F.lit(None).cast(COPY_TYPE))
                                .withColumn("n_deliveries", F.lit(None).cast("long"))
                                .withColumn("n_versions", F.lit(None).cast("long"))
                                .withColumn("first_time", F.col("modification_time")), root)
    images = classified.where(F.col("reason").isNull()).drop("reason")
    results = materialize(image_outcomes(batch, logbook_text, targets, root, images=images))
    touched = classified.where(F.col("night").isNotNull()).select("night", "tag").distinct()
    nights = touched.select("night").distinct()

    old_outcomes = _read(spark, paths["outcomes"], schemas.OUTCOMES).where(F.col("tag").isNotNull())
    old_spectra = _read(spark, paths["spectra"], schemas.SPECTRA).where(F.col("tag").isNotNull())
    new_outcomes = (old_outcomes.join(nights, "night", "left_semi")
                    .join(touched, ["night", "tag"], "left_anti")
                    .unionByName(outcomes_of(results).select(*schemas.OUTCOMES.fieldNames())))
    new_spectra = (old_spectra.join(nights, "night", "left_semi")
                   .join(touched, ["night", "tag"], "left_anti")
                   .unionByName(spectra_of(results).select(*schemas.SPECTRA.fieldNames())))
    marker_o = nights.select(*[F.col("night") if f.name == "night" else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in schemas.OUTCOMES.fields])
    marker_s = nights.select(*[F.col("night") if f.name == "night" else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in schemas.SPECTRA.fields])
    new_outcomes = materialize(new_outcomes.unionByName(marker_o))
    new_spectra = materialize(new_spectra.unionByName(marker_s))
    write_by_night(new_outcomes, paths["outcomes"], "nights")
    write_by_night(new_spectra, paths["spectra"], "nights")

    # Remember the newest versions, then refresh the counts of the nights
    # this batch delivered to (also on a replay, when nothing changed).
    merged_versions = materialize(stored.join(changed.select("path"), "path", "left_anti")
                                  .unionByName(changed.select(*VERSIONS.fieldNames())))
    merged_versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("bucket").parquet(paths["versions"])

    delivered_nights = classify_paths(
        incoming.withColumn("n_deliveries", F.lit(None).cast("long"))
        .withColumn("n_versions", F.lit(None).cast("long"))
        .withColumn("first_time", F.col("modification_time")), root) \
        .where(F.col("night").isNotNull()).select("night").distinct()
    current = (_read(spark, paths["outcomes"], schemas.OUTCOMES).where(F.col("tag").isNotNull())
               .join(delivered_nights, "night", "left_semi"))
    counts = nightly_run_summary(current)
    summary = (delivered_nights.join(counts, "night", "left")
               .select("night", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in schemas.SUMMARY_COUNTS]))
    write_by_night(summary, paths["summary"], "nights")


def read_stream_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    ensure_tables(spark, out_dir)
    return (_read(spark, tables(out_dir)["outcomes"], schemas.OUTCOMES)
            .where(F.col("tag").isNotNull()).select(*schemas.OUTCOMES.fieldNames()))


def read_stream_spectra(spark: SparkSession, out_dir: str) -> DataFrame:
    ensure_tables(spark, out_dir)
    return (_read(spark, tables(out_dir)["spectra"], schemas.SPECTRA)
            .where(F.col("tag").isNotNull()).select(*schemas.SPECTRA.fieldNames()))


def read_stream_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    ensure_tables(spark, out_dir)
    return (_read(spark, tables(out_dir)["summary"], SUMMARY)
            .where(F.col("n_found") > 0).select(*SUMMARY.fieldNames()))


def start_delivery_stream(spark: SparkSession, landing_dir: str, logbook_text: DataFrame,
                          targets: DataFrame, out_dir: str, checkpoint_location: str,
                          root: str = DEFAULT_ROOT, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the delivery stream; with ``available_now`` it stops once caught up."""
    reader = spark.readStream.schema(schemas.RAW_FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deliveries = reader.parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(batch.sparkSession, batch, logbook_text, targets, out_dir, root)

    writer = (deliveries.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="30 seconds")
    return writer.start()
