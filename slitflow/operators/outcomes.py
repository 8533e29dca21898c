"""Per-image outcomes, their labels and the run reports.

Each image has exactly one status, decided in this order: skipped (no usable
logbook parameters), value_error (not a valid image), remote_error (target
not in the catalog), index_error (extraction window leaves the frame), ok.
Counts are single partial-plus-final aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slitflow.functions.quantiles import exact_median

STATUSES = ["ok", "skipped", "value_error", "remote_error", "index_error"]

# Error class recorded for each failing status.
ERROR_NAMES = {
    "value_error": "ValueError",
    "remote_error": "RemoteServiceError",
    "index_error": "IndexError",
}


def status_column(usable: Column, valid: Column, resolved: Column, in_bounds: Column) -> Column:
    return (F.when(~F.coalesce(usable, F.lit(False)), "skipped")
            .when(~F.coalesce(valid, F.lit(False)), "value_error")
            .when(~F.coalesce(resolved, F.lit(False)), "remote_error")
            .when(~F.coalesce(in_bounds, F.lit(False)), "index_error")
            .otherwise("ok"))


def error_column(status: Column) -> Column:
    expr = F.lit(None).cast("string")
    for s, name in ERROR_NAMES.items():
        expr = F.when(status == s, F.lit(name)).otherwise(expr)
    return expr


def label_column(path: Column, error: Column) -> Column:
    """The path, plus '_<Error>_BAD' for failures."""
    return F.when(error.isNull(), path).otherwise(F.concat(path, F.lit("_"), error, F.lit("_BAD")))


def with_labels(df: DataFrame) -> DataFrame:
    """Add error and label from status."""
    err = error_column(F.col("status"))
    return df.withColumn("error", err).withColumn("label", label_column(F.col("path"), F.col("error")))


def outcome_counts() -> list[Column]:
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("n_found"),
        F.count_if(s != "skipped").alias("n_processed"),
        F.count_if(s == "ok").alias("n_good"),
        F.count_if(s == "index_error").alias("n_index"),
        F.count_if(s == "value_error").alias("n_value"),
        F.count_if(s == "remote_error").alias("n_remote"),
    ]


def campaign_run_summary(outcomes: DataFrame) -> DataFrame:
    """One row of counts over all images; zeros, not nulls, when nothing matched."""
    return outcomes.agg(*outcome_counts())


def nightly_run_summary(outcomes: DataFrame) -> DataFrame:
    """The same counts for each night with at least one image."""
    return outcomes.groupBy("night").agg(*outcome_counts())


def weekly_run_summary(outcomes: DataFrame) -> DataFrame:
    """The same counts for each calendar week from Monday, with success rate and median seeing.

    Nights that are no calendar date share one row without a date.
    """
    undated = F.lit("0001-01-01").cast("date")
    day = F.try_to_timestamp("night", F.lit("yyyyMMdd"))
    weeks = outcomes.withColumn("week_start", F.coalesce(F.date_trunc("week", day).cast("date"), undated))
    counts = weeks.groupBy("week_start").agg(F.count_distinct("night").alias("n_nights"), *outcome_counts())
    seeing = exact_median(weeks.where(F.col("status") != "skipped"), ["week_start"], "log_seeing", "median_seeing")
    return (counts.join(seeing.drop("n"), "week_start", "left")
            .withColumns({"week_start": F.nullif("week_start", undated),
                          "success_rate": F.try_divide("n_good", "n_processed")})
            .select("week_start", "n_nights", "n_found", "n_processed", "n_good", "n_index", "n_value", "n_remote",
                    "success_rate", "median_seeing"))


def failure_report(outcomes: DataFrame) -> DataFrame:
    """Failed images with their error class."""
    return (outcomes.where(F.col("status").isin(list(ERROR_NAMES)))
            .select("night", "tag", "path", "status", "error"))


def images_with_status(outcomes: DataFrame, status: str) -> DataFrame:
    """Outcome rows of one status; decided by the status column only."""
    if status not in STATUSES:
        raise ValueError(f"unknown status {status!r}; expected one of {STATUSES}")
    return (outcomes.where(F.col("status") == F.lit(status))
            .select("night", "tag", "path", "status", "error", "label"))
