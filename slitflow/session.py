"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Python workers hold up to two Arrow batches of image bytes at once, and what is decoded from one.
BATCH_BYTES = 8 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings that suit image workloads: AQE on, UTC timestamps, Arrow batches
# bounded by bytes (a frame can be tens of MB), small file splits so large
# image files spread over tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    BATCH_BYTES_SETTING: str(BATCH_BYTES),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "slitflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def bound_batches(spark: SparkSession) -> None:
    """Hold Arrow batches to ``BATCH_BYTES``, unless the session has a size of its own."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return folder


def materialize_observed(df: DataFrame, name: str, metrics: list[Column]) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate ``metrics`` computed while writing.

    The metrics ride along the write job (``DataFrame.observe``), so no
    second pass over the data is needed to measure it.
    """
    observation = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    staged = materialize(df.observe(observation, *metrics), name)
    return staged, observation.get


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (later stages, retries and lost executors never
    recompute what came before) in a single job, and the written table has
    real file statistics for Spark's join planning. Each call writes a new
    folder, so an earlier result being read is never overwritten.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark).rstrip("/")
    path = f"{folder}/slitflow-stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
