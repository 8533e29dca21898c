"""Readers for the campaign tables, always with explicit schemas.

Parquet column pruning keeps ``content`` out of the scan whenever a job only
needs file metadata, so listing a campaign never reads image bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slitflow import schemas


def _table(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw_frames(spark: SparkSession, folder: str) -> DataFrame:
    """File deliveries: path, modification_time, length, content.

    Also adds ``delivery_file`` and ``delivery_row``, the Parquet file and row
    index of each delivery record. They identify one copy among identical
    repeated deliveries, so a job can fetch exactly one copy of each image's
    bytes without de-duplicating (and shuffling) the bytes themselves.
    """
    df = spark.read.schema(schemas.RAW_FRAMES).parquet(_table(folder, "raw_frames"))
    return with_delivery_ids(df)


def with_delivery_ids(df: DataFrame) -> DataFrame:
    """Add delivery_file and delivery_row from a Parquet scan's file metadata."""
    return df.select("*", F.col("_metadata.file_path").alias("delivery_file"),
                     F.col("_metadata.row_index").alias("delivery_row"))


def read_logbook_text(spark: SparkSession, folder: str) -> DataFrame:
    """The logbook as delivered: every cell is text."""
    return spark.read.schema(schemas.LOGBOOK_TEXT).parquet(_table(folder, "logbook"))


def read_targets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.TARGETS).parquet(_table(folder, "targets"))


def read_reference_spectra(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.REFERENCE_SPECTRA).parquet(_table(folder, "reference_spectra"))


def read_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.RUN_LEDGER).parquet(_table(folder, "run_ledger"))


def scan_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching a Hadoop glob whole, in the raw_frames layout.

    Use this to run the pipeline straight on a directory tree of FITS files
    (``root/*/*.fits``). The ``binaryFile`` source skips empty files and names
    starting with '_' or '.', so those never appear. To read only parts of chosen
    files, see ``sources.files``.
    """
    return (spark.read.format("binaryFile").load(pattern)
            .select(F.col("path"),
                    F.col("modificationTime").alias("modification_time"),
                    F.col("length"),
                    F.col("content")))


def read_logbook_csv(spark: SparkSession, path: str, delimiter: str = ",",
                     columns: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV logbook into the text layout of the logbook table.

    ``columns`` maps logbook column names to the CSV header names when they
    differ; columns absent from the file become null text. Cells in quotes may
    hold delimiters, line breaks and doubled quotes, so a file is read by one task.
    """
    columns = columns or {}
    raw = (spark.read.option("header", True).option("delimiter", delimiter).option("multiLine", True)
           .option("quote", '"').option("escape", '"').csv(path))
    present = set(raw.columns)
    cols = []
    for name in schemas.LOGBOOK_COLUMNS:
        source = columns.get(name, name)
        cols.append((F.col(f"`{source}`") if source in present else F.lit(None))
                    .cast("string").alias(name))
    return raw.select(*cols)
