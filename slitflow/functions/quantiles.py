"""Exact medians of groups of any size.

A hot group is never sorted in one task. Its median is bracketed between two
approximate quantiles, the values below and inside the bracket are counted, and
the bracket is narrowed again until few enough values are left to be put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slitflow.session import materialize

ACCURACY = 10_000
# So many values of a group are put in order by one task.
SORTED_VALUES = 50_000


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median",
                 accuracy: int = ACCURACY, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """keys + n + exact median (mean of the two middle values for an even count).

    Null values and groups without others are left out; keys must not be null.
    """
    # Staged once: every pass below reads it.
    data = materialize(df.select(*keys, F.col(value).cast("double").alias("_v"))
                       .where(F.col("_v").isNotNull()), "median-input")
    brackets = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    brackets = materialize(brackets.withColumns({"_below": F.lit(0).cast("long"), "_inside": F.col("_n")}), "median-brackets")
    largest = _largest(brackets)
    while largest > sorted_values:
        narrowed = materialize(_narrow(data, brackets, keys, accuracy), "median-brackets")
        before, largest, brackets = largest, _largest(narrowed), narrowed
        if largest > before / 2:
            break  # what is left are many copies of few values
    counts = (_inside(data, brackets, keys).groupBy(*keys, "_n", "_below", "_v").count()
              .withColumn("_until", F.col("_below") + F.sum("count").over(Window.partitionBy(*keys).orderBy("_v"))))
    ranked = lambda rank: F.min(F.when(F.col("_until") >= rank, F.col("_v")))
    return (counts.groupBy(*keys, F.col("_n").alias("n"))
            .agg(((ranked(F.floor((F.col("_n") + 1) / 2)) + ranked(F.floor(F.col("_n") / 2) + 1)) / 2).alias(name)))


def _inside(data: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    return data.join(brackets, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))


def _largest(brackets: DataFrame) -> int:
    """The most values in a bracket that holds different ones."""
    return brackets.where("_lo < _hi").agg(F.coalesce(F.max("_inside"), F.lit(0))).first()[0]


def _narrow(data: DataFrame, brackets: DataFrame, keys: list[str], accuracy: int) -> DataFrame:
    """Brackets between the approximate quantiles on both sides of the median, with exact counts."""
    slices = 50
    inside = _inside(data, brackets, keys)
    quantiles = (inside.groupBy(*keys, "_n", "_below", "_inside")
                 .agg(F.percentile_approx("_v", [k / slices for k in range(slices + 1)], accuracy).alias("_q")))
    # One slice more on each side than the median's own covers the quantiles' error.
    at = lambda rank: (rank - F.col("_below")) * slices / F.col("_inside")
    low = F.greatest(F.floor(at(F.floor((F.col("_n") + 1) / 2))) - 1, F.lit(0)).cast("int")
    high = F.least(F.ceil(at(F.floor(F.col("_n") / 2) + 1)) + 1, F.lit(slices)).cast("int")
    cut = quantiles.select(*keys, F.get("_q", low).alias("_from"), F.get("_q", high).alias("_to"))
    counted = (inside.join(cut, keys).groupBy(*keys, "_n", "_below", "_from", "_to")
               .agg(F.count_if(F.col("_v") < F.col("_from")).alias("_less"),
                    F.count_if((F.col("_v") >= F.col("_from")) & (F.col("_v") <= F.col("_to"))).alias("_inside")))
    return counted.select(*keys, "_n", F.col("_from").alias("_lo"), F.col("_to").alias("_hi"),
                          (F.col("_below") + F.col("_less")).alias("_below"), "_inside")
