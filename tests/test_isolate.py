"""Finding failing records from errors alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatbed.plans.isolate import failing_records


def test_failing_records_are_found_by_reading_groups_alone(spark, tmp_path):
    records = spark.range(300).select(F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"))
    bad = {7, 150, 151}
    read = []

    def load(some):
        read.append(some.inputFiles())
        if bad & {r.offset for r in some.collect()}:
            raise ValueError("not accepted")

    found = failing_records(records, load, str(tmp_path / "groups"))
    assert {(r.topic, r.partition, r.offset) for r in found} == {("t", o % 3, o) for o in bad}
    assert len(found) == len(bad)
    # Every trial after the empty one reads the files of one group.
    assert all(len({f.rsplit("/", 1)[0] for f in files}) == 1 for files in read[1:])
