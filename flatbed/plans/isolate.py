"""Finding the records that make a load fail, from nothing but its errors.

The records of a failed load are dealt into a few groups, which are loaded apart
from each other; those that fail are dealt again, until single records stand alone.
With few such records, that takes a few rounds of small loads for any number of
records.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_FAILED = "LOAD_FAILED"

#: Groups that the records of a failed load are dealt into.
GROUPS = 8
GROUP = "group"

#: Records of a group that one task writes.
TASK_RECORDS = 5_000


def place_columns(records: DataFrame) -> list[str]:
    """What identifies a record: its topic, where that is known, partition and offset."""
    return [c for c in ("topic", "partition", "offset") if c in records.columns]


def failing_records(records: DataFrame, load: Callable[[DataFrame], None], folder: str, at_once: int = GROUPS) -> list[Row]:
    """The places of the records whose load fails even alone.

    ``load`` tries some of the records, and raises if that fails.  If even a
    load without records fails, the target is at fault: its error is raised.
    Records that fail only together are not found.  The groups of each round lie
    below ``folder``, so that a trial reads no other records than its own.
    """
    load(records.limit(0))
    spark, place, found, round_ = records.sparkSession, place_columns(records), [], 0
    schema = T.StructType([*records.schema.fields, T.StructField(GROUP, T.LongType())])
    tasks, waiting = records.count() // TASK_RECORDS, records.withColumn(GROUP, F.lit(0).cast("long"))

    def fails(group: str) -> bool:
        try:
            load(spark.read.schema(records.schema).parquet(group))
        except Exception:
            return True
        return False

    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        while waiting is not None:
            path, tasks = f"{folder}/{round_}", tasks // GROUPS
            part = F.pmod(F.xxhash64(*place, F.lit(round_)), F.lit(GROUPS))
            dealt = waiting.withColumn(GROUP, F.col(GROUP) * GROUPS + part)
            dealt = dealt.repartition(GROUP, F.pmod(F.xxhash64(F.lit("task"), *place), F.lit(tasks + 1)))
            dealt.write.partitionBy(GROUP).parquet(path)
            written, at = spark.read.schema(schema).parquet(path), F.struct(*place)
            groups = written.groupBy(GROUP).agg(F.min(at).alias("first"), F.max(at).alias("last")).collect()
            tried = pool.map(inheritable_thread_target(spark)(fails), [f"{path}/{GROUP}={g[GROUP]}" for g in groups])
            failed = [g for g, bad in zip(groups, tried, strict=True) if bad]
            found += [g["first"] for g in failed if g["first"] == g["last"]]
            several = [f"{path}/{GROUP}={g[GROUP]}" for g in failed if g["first"] != g["last"]]
            waiting = spark.read.schema(schema).option("basePath", path).parquet(*several) if several else None
            round_ += 1
    return found


def mark_failed(classified: DataFrame, places: list[Row]) -> DataFrame:
    """Classified records, with a reason for those at the given places."""
    if not places:
        return classified
    names = place_columns(classified)
    schema = ", ".join(f"_{n} {classified.schema[n].dataType.simpleString()}" for n in names)
    failed = classified.sparkSession.createDataFrame([tuple(p[n] for n in names) for p in places], schema)
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]
    marked = classified.join(F.broadcast(failed.withColumn("_failed", F.lit(LOAD_FAILED))), same, "left")
    return marked.withColumn("reason", F.coalesce("reason", "_failed")).select(*classified.columns)
