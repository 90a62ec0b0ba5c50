"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(values: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """The median of a whole-number column for each key: the key and ``median``, a double.

    The median of an even number of values is the mean of the middle two.
    Values are counted in ranges of ``width`` first, and only those in the
    ranges that hold the middle are put in order, so the values of a large group
    are never brought together.  A key that may be NULL is passed as a struct.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    span = F.floor(F.col(value) / F.lit(width)).alias("span")
    spans = counts.groupBy(key, span).agg(F.sum("n").alias("n"))
    upto = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = spans.select(
        key, "span", (F.sum("n").over(upto) - F.col("n")).alias("before"), "n", F.sum("n").over(Window.partitionBy(key)).alias("of")
    )
    low, high = F.expr("(of + 1) div 2"), F.expr("(of + 2) div 2")
    middle = placed.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low))
    middle = middle.select(key, "span", F.col("before"), low.alias("low"), high.alias("high"))
    inside = Window.partitionBy(key, "span").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = counts.select("*", span).join(middle, [key, "span"]).withColumn("upto", F.col("before") + F.sum("n").over(inside))
    at_or_past = lambda rank: F.min(F.when(F.col("upto") >= F.col(rank), F.col(value)))
    return ordered.groupBy(key).agg(((at_or_past("low") + at_or_past("high")) / 2).alias("median"))
