"""Reading a nested Parquet copy with only the paths a table uses."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from flatbed.sources.schema import keep_paths

ITEM = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType()), T.StructField("c", T.StringType())])
SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("doc", T.StructType([T.StructField("x", T.StringType()), T.StructField("items", T.ArrayType(ITEM))])),
    ]
)


def test_keep_paths_keeps_only_named_fields():
    kept = keep_paths(SCHEMA, ["id", "doc.items.b", "doc.missing"])
    assert kept.simpleString() == "struct<id:string,doc:struct<items:array<struct<b:bigint>>>>"


def test_whole_field_wins_over_its_parts():
    assert keep_paths(SCHEMA, ["doc.items", "doc.items.b"]) == keep_paths(SCHEMA, ["doc.items"])


def test_pruned_read_keeps_null_elements_apart_from_empty_ones(spark):
    rows = [
        ("r1", ("x", [("a", 1, "c"), None, (None, None, None)])),
        ("r2", ("x", None)),
        ("r3", ("x", [])),
    ]
    path = tempfile.mkdtemp(prefix="pruned-") + "/t"
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    pruned = spark.read.schema(keep_paths(SCHEMA, ["id", "doc.items.b"])).parquet(path)
    got = {r["id"]: r["doc"]["items"] for r in pruned.collect()}
    assert [None if e is None else e["b"] for e in got["r1"]] == [1, None, None]
    assert got["r1"][1] is None and got["r1"][2] is not None
    assert got["r2"] is None and got["r3"] == []
