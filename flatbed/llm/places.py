"""Places of rows in an order over a whole table, without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatbed.llm.frames import saved


def placed(rows: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """The rows with `place` (from 0, without gaps, in each group), `size` of the group, and `tree`, a number for it.

    Numbers of groups rise with the values of the column `group`, null first.
    The rows are sorted over all tasks and written with their place in their
    part; what stands before each part comes from counts for each part and
    group. Rows that tie in everything are still dealt over several parts.
    `rows` are read twice and should be saved.
    """
    keys = [F.col(group).asc_nulls_first()] if group else []
    ranked = rows.withColumn("tie", F.monotonically_increasing_id()).orderBy(*keys, *order, "tie").drop("tie")
    ranked = saved(ranked.withColumn("at", F.monotonically_increasing_id()), "ordered-rows")
    ranked = ranked.withColumns({"part": F.shiftright("at", 33), "own": F.col(group) if group else F.lit(0)})
    whole = Window.partitionBy("own")
    runs = ranked.groupBy("own", "part").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    runs = runs.select(
        F.col("own").alias("run_own"),
        F.col("part").alias("run_part"),
        (F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("start")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
        F.min("start").over(whole).alias("tree"),
    )
    same = F.col("own").eqNullSafe(F.col("run_own")) & (F.col("part") == F.col("run_part"))
    found = ranked.join(runs, same).withColumn("place", F.col("at") + F.col("shift"))
    return found.select(*[f"`{c}`" for c in rows.columns], "tree", "place", "size")
