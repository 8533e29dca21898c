"""Explicit schemas of every table the library reads or writes."""

from pyspark.sql import types as T

RAW_FRAMES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

LOGBOOK_COLUMNS = [
    "tag", "date_obs", "target", "xpos", "ypos", "exptime", "airmass",
    "filter", "disperser", "seeing", "skip", "comment",
]

LOGBOOK_TEXT = T.StructType([T.StructField(c, T.StringType(), True) for c in LOGBOOK_COLUMNS])

LOGBOOK = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("date_obs", T.TimestampType()),
    T.StructField("target", T.StringType()),
    T.StructField("xpos", T.IntegerType()),
    T.StructField("ypos", T.IntegerType()),
    T.StructField("exptime", T.DoubleType()),
    T.StructField("airmass", T.DoubleType()),
    T.StructField("filter", T.StringType()),
    T.StructField("disperser", T.StringType()),
    T.StructField("seeing", T.DoubleType()),
    T.StructField("skip", T.BooleanType()),
    T.StructField("comment", T.StringType()),
])

TARGETS = T.StructType([
    T.StructField("target", T.StringType(), False),
    T.StructField("ra_deg", T.DoubleType(), False),
    T.StructField("dec_deg", T.DoubleType(), False),
    T.StructField("object_type", T.StringType(), False),
    T.StructField("vmag", T.DoubleType(), True),
    T.StructField("aliases", T.ArrayType(T.StringType()), False),
])

REFERENCE_SPECTRA = T.StructType([
    T.StructField("target", T.StringType(), False),
    T.StructField("bin", T.IntegerType(), False),
    T.StructField("wavelength_nm", T.DoubleType(), False),
    T.StructField("ref_flux", T.DoubleType(), True),
])

RUN_LEDGER = T.StructType([
    T.StructField("attempt_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("status", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
])

OUTCOMES = T.StructType([
    T.StructField("night", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("label", T.StringType()),
])

SPECTRA = T.StructType([
    T.StructField("night", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("flux", T.DoubleType()),
])

# What an image's processing depends on besides its file; nulls as in the lookups.
INPUTS = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("xpos", T.IntegerType()),
    T.StructField("ypos", T.IntegerType()),
    T.StructField("usable", T.BooleanType()),
    T.StructField("catalog_target", T.StringType()),
])

SUMMARY_COUNTS = ["n_found", "n_processed", "n_good", "n_index", "n_value", "n_remote"]
