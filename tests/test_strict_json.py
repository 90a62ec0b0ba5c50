"""Texts that are not exactly one JSON object of the right kinds; all are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.functions.values import as_instant, integer_flag
from flatbed.sources.messages import classify, good_documents

CASES = [
    ('{"order":{"id":"a"}}', None, "a"),
    (' {"order":{"id":"a"}}\n', None, "a"),
    ('{"order":{"id":"a","sellerId":5}}', None, "a"),
    ('{"order":{"id":"a"}} xyz', "MALFORMED", None),
    ('{"order":{"id":"a"}}{"order":{"id":"b"}}', "MALFORMED", None),
    ("{'order':{'id':'a'}}", "MALFORMED", None),
    ('[{"order":{"id":"a"}}]', "MALFORMED", None),
    ("null", "MALFORMED", None),
    ('{"order":{"id":"a","sellerId":{"b":1}}}', "MALFORMED", "a"),
    ('{"order":{"id":"a","sellerId":["b"]}}', "MALFORMED", "a"),
    ('{"order":{"id":"a","sellerId":"\\"sellerId\\":{"}}', None, "a"),
    ('{"order":{"id":"a","extra":{"code":{"x":1},"sellerId":[2.50]}}}', None, "a"),
    ('{"extra":{"order":{"id":{"x":1}}},"order":{"id":"a"}}', None, "a"),
    ('{"order":{"id":"a","seller\\u0049d":{"b":1}}}', "MALFORMED", "a"),
    ('{"order":{"id":"a","searchableFields":[{"a":1}]}}', "MALFORMED", "a"),
    ('{"order":{"id":"a","searchableFields":["x, ]",["a"]]}}', "MALFORMED", "a"),
    ('{"order":{"id":"a","searchableFields":["{", 1.50, null, true]}}', None, "a"),
    ('{"order":{"id":"a","lineItems":[{"quantity":2.0},null,{"quantity":2.5},{"quantity":99999999999999999999}]}}', None, "a"),
    ('{"order":{"id":"a","lineItems":[{"quantity":"2"}]}}', "MALFORMED", "a"),
    ('{"order":{"id":"a","lineItems":[{"itemDetail":{"itemId":[1]}}]}}', "MALFORMED", "a"),
    ('{"order":{"id":7.10}}', "NO_ORDER_ID", None),
    ('{"order":{"id":{"sellerId":7.10}}}', "MALFORMED", None),
    ('{"order":{"id":7}}', "NO_ORDER_ID", None),
    ('{"order":{"id":true}}', "NO_ORDER_ID", None),
    ('{"order":{"id":""}}', "NO_ORDER_ID", ""),
    ('{"order":null}', "NO_ORDER_ID", None),
    ("{}", "NO_ORDER_ID", None),
    (" ", "EMPTY", None),
]


def test_records(spark):
    rows = [(0, k, text) for k, (text, _, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "partition int, offset long, value string").withColumn("timestamp", F.lit(None).cast("timestamp"))
    found = {r.offset: (r.reason, r.order_id) for r in classify(records).collect()}
    assert found == {k: (reason, order_id) for k, (_, reason, order_id) in enumerate(CASES)}


def test_numbers_in_text_fields_stay_as_sent(spark):
    text = """{"order": {"id": "a", "sellerId" : 1.10, "type": -0, "zoneId": 1E5, "locale": 12.50e-3, "entryType": 7,
        "searchableFields": ["1.0, \\" 2.0", 1.10, 20.00, "x", null, true, 3.0], "orderTotal": {"total": 1.10},
        "releaseGroupIdSeq": 3.00, "lineItems": [{"quantity": 2.0}, {"quantity": 2.5}, {"quantity": 4}],
        "charges": [{"id": 5.0}]}}"""
    records = spark.createDataFrame([(0, 0, text, None)], "partition int, offset long, value string, timestamp timestamp")
    order = good_documents(classify(records)).first()["order"]
    assert [order[n] for n in ("sellerId", "type", "zoneId", "locale", "entryType")] == ["1.10", "-0", "1E5", "12.50e-3", "7"]
    assert order.searchableFields == ['1.0, " 2.0', "1.10", "20.00", "x", None, "true", "3.0"]
    assert (order.orderTotal.total, order.releaseGroupIdSeq, order.charges[0].id) == (1.1, 3, "5.0")
    assert [line.quantity for line in order.lineItems] == [2, None, 4]


def test_flags_and_instants(spark):
    flags = {"true": 1, "false": 0, "12": 12, "0": 0, "-3": -3, "007": None, "5\n": None, "-0": None, "TRUE": None, "99999999999": None}
    times = {"2026-03-01T10:00:00Z": True, "2026-03-01": True, "12:30": False, "T12:30:00Z": False, "soon": False}
    rows = spark.createDataFrame([(t,) for t in [*flags, *times]], "t string")
    found = {r.t: r for r in rows.select("t", integer_flag(F.col("t"), T.StringType()).alias("n"), as_instant(F.col("t")).alias("at")).collect()}
    assert {t: found[t].n for t in flags} == flags
    assert {t: found[t].at is not None for t in times} == times
