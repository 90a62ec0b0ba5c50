"""Per-line totals over flat detail rows: aggregate, join back, or window.

The staging tables take line totals inside the arrays (``child_sum_in_array``)
and need no shuffle.  These operators serve input that is already flat: the
totals are grouped on the line's identity (record coordinates and the line's
position), never on the line number alone, so a row cannot take the total of
another line or another record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatbed.session import materialize


def child_sum_in_array(children: Column, measure: str) -> Column:
    """Sum of a measure over the distinct elements of an array (equal elements
    count once, NULLs ignored); NULL when no element has a value.  No shuffle."""
    return F.aggregate(
        F.array_distinct(children),
        F.lit(None).cast("long"),
        lambda acc, x: F.coalesce(acc + x[measure], acc, x[measure]),
    )


def child_sum(detail: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Per-key sum of a measure (partial sums are folded before the shuffle)."""
    return detail.groupBy(*keys).agg(F.sum(measure).cast("long").alias(name))


def distinct_children(detail: DataFrame, keys: Sequence[str], name: str = "OCCURRENCES") -> DataFrame:
    """How often each distinct combination of the key columns occurs (NULLs equal)."""
    return detail.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_rollup(detail: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join per-key totals back to the detail rows; Spark picks the join strategy."""
    return detail.join(totals, list(keys), how)


def join_rollup_broadcast(detail: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """The same join with the totals fixed first, so that Spark knows their size.

    Below ``spark.sql.autoBroadcastJoinThreshold`` they are sent whole to every
    task; beyond it the join shuffles.
    """
    return detail.join(materialize(totals, "totals"), list(keys), how)


def partition_total(detail: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Put the per-key total of a measure on every detail row, by a window."""
    w = Window.partitionBy(*keys)
    return detail.withColumn(name, F.sum(measure).over(w).cast("long"))
