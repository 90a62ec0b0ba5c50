"""Helpers over DataFrames shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatbed.session import run_dir

#: Text a helper handles in one go, in bytes; bounds a task's memory whatever a batch holds.
SLICE_BYTES = 8 << 20

#: The largest key of a row.
LAST = (1 << 63) - 1


def saved(df: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet to a new folder below the cluster's shared folder, and read back.

    Cuts the lineage: a lost executor never causes what lies before to run
    again, and later steps may read the rows several times.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> tuple[DataFrame, int]:
    """The rows as `doc`, a key, and `row`, a struct of their columns; and the largest key that is a doc_id.

    Rows without doc_id get keys of their own, counted down from `LAST`. They are
    written once with their place, so that a task that runs again finds the same keys.
    """
    key, row = F.col("doc_id").cast("long"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    named = docs.where(key.isNotNull()).select(key.alias("doc"), row)
    lone = saved(docs.where(key.isNull()).select(F.monotonically_increasing_id().alias("at"), row), "rows-without-id")
    part = F.shiftright("at", 33)  # a partition's number stands above the places in it
    before, count = [], 0
    for number, rows in sorted(map(tuple, lone.groupBy(part).count().collect())):
        before.append((number, count))
        count += rows
    if not count:
        return named, LAST
    starts = F.broadcast(docs.sparkSession.createDataFrame(before, "part long, before long"))
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    lone = lone.withColumn("part", part).join(starts, "part").select((F.lit(LAST) - place).alias("doc"), "row")
    return named.union(lone), LAST - count


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose `column` holds about `most` bytes; a longer text stays whole."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def map_slices(
    df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType
) -> DataFrame:
    """`function` over runs of rows of bounded size; it returns a batch of `schema`, or None for no rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            out = function(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def broadcast_file(spark: SparkSession, path: str):
    """A local file's bytes, sent once to each executor (for vocabularies: a few MB)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
