"""Decoding and classifying record values that the shared tables do not contain."""

from __future__ import annotations

from pyspark.sql import types as T

from flatbed.sources.messages import classify, decode_envelope

RECORD = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Made-up record values: bytes that are not UTF-8, a document cut inside a
# two-byte character, an empty value, white space, and one good document.
VALUES = [
    (0, 1, bytearray(b"\xff\xfe{}")),
    (0, 2, bytearray('{"order": {"id": "A-1", "sellerId": "caf'.encode("utf-8") + "é".encode("utf-8")[:1])),
    (0, 3, bytearray(b"")),
    (0, 4, bytearray(b" \n ")),
    (0, 5, bytearray(b'{"topicName": "ORDER_CREATED", "order": {"id": "A-5"}}')),
]


def records(spark):
    return spark.createDataFrame([(p, o, None, v) for p, o, v in VALUES], RECORD)


def test_values_that_are_not_utf8_decode_to_null(spark):
    got = {r["offset"]: r["value"] for r in decode_envelope(records(spark)).collect()}
    assert got[1] is None and got[2] is None
    assert got[3] == "" and got[4] == " \n "
    assert got[5].startswith('{"topicName"')


def test_reasons(spark):
    got = {r["offset"]: (r["reason"], r["order_id"]) for r in classify(records(spark)).collect()}
    assert got == {
        1: ("MALFORMED", None),
        2: ("MALFORMED", None),
        3: ("EMPTY", None),
        4: ("EMPTY", None),
        5: (None, "A-5"),
    }
