"""Name/value attribute lists (``customAttributes``).

An attribute list is kept as an array of ``{name, value}`` structs, not a map:
order matters and names may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attribute_by_name(bag: Column, name: str) -> Column:
    """Value of the first attribute with exactly this name (case-sensitive), else NULL."""
    return F.get(F.filter(bag, lambda a: a["name"] == F.lit(name)), 0)["value"]


def attribute_at(bag: Column, index: int, name: str) -> Column:
    """Value at a 0-based position when the name there is exactly ``name``, else NULL.

    Positions past the end give NULL.
    """
    item = F.get(bag, index)
    return F.when(item["name"] == F.lit(name), item["value"])


def attributes_to_rows(df: DataFrame, bag: Column, keep: list[Column]) -> DataFrame:
    """One row per non-NULL attribute: the ``keep`` columns, ``ATTRIB_NAME``, ``ATTRIB_VALUE``.

    A missing, NULL or empty list gives no row.
    """
    return (
        df.select(*keep, F.explode(bag).alias("_attr"))
        .where(F.col("_attr").isNotNull())
        .select(
            *[c for c in df.select(*keep).columns],
            F.col("_attr")["name"].alias("ATTRIB_NAME"),
            F.col("_attr")["value"].alias("ATTRIB_VALUE"),
        )
    )
