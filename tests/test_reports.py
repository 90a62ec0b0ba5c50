"""Reports over order documents, against the same figures counted record by record."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import model
from flatbed.jobs import reports as jobs
from flatbed.jobs.common import mapping
from flatbed.operators.flatten import flatten_arrays
from flatbed.plans.reports import KEY_COLUMNS, compare_loads
from flatbed.plans.tables import TABLE_NAMES
from flatbed.sources.schema import ORDER_DOCUMENT, known_path
from parquet_rows import arrow


@pytest.fixture(scope="module")
def good(data_dir):
    return model.good(model.records(arrow(data_dir, "order_messages")))


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def present(arr) -> list:
    return [x for x in model.inner(arr) if x is not None]


def attribute_lists(order):
    yield "ORDER", order.get("customAttributes")
    for charge in present(order.get("charges")):
        yield "CHARGES", charge.get("customAttributes")
    for payment in present(order.get("paymentMethods")):
        yield "PAYMENT", payment.get("customAttributes")
    for line in present(order.get("lineItems")):
        yield "LINE", line.get("customAttributes")
        for charge in present(line.get("charges")):
            yield "LINE_CHARGES", charge.get("customAttributes")
            for discount in present(charge.get("discounts")):
                yield "DISCOUNT", discount.get("customAttributes")


def test_attribute_catalog(spark, data_dir, good):
    elements, messages, repeated, values = Counter(), Counter(), Counter(), defaultdict(set)
    for r in good:
        seen = set()
        for scope, attributes in attribute_lists(r["doc"]["order"]):
            names = Counter((scope, a.get("name")) for a in present(attributes))
            elements += names
            seen |= set(names)
            repeated.update(k for k, n in names.items() if n > 1)
            for a in present(attributes):
                values[scope, a.get("name")] |= {a.get("value")} - {None}
        messages.update(seen)
    want = Counter((*k, n, messages[k], len(values[k]), repeated[k]) for k, n in elements.items())
    assert bag(jobs.attribute_catalog(spark, data_dir)) == want


def test_priced_lines(spark, data_dir, good):
    want = Counter()
    for r in good:
        for line in model.elements(r["doc"]["order"].get("lineItems")):
            for charge in model.elements((line or {}).get("charges")):
                for tax in model.elements((charge or {}).get("taxes")):
                    for discount in model.elements((charge or {}).get("discounts")):
                        line_, charge_, tax_, discount_ = line or {}, charge or {}, tax or {}, discount or {}
                        amount = model.money(tax_.get("amount"))
                        ids = line_.get("lineNo"), charge_.get("id"), tax_.get("taxName"), amount, discount_.get("id")
                        want[(r["partition"], r["offset"], *ids)] += 1
    assert bag(jobs.flatten_arrays(spark, data_dir)) == want


def test_key_audit_counts_written_keys(spark, data_dir, good):
    columns = mapping(spark, data_dir)
    got = {r["TABLE_NAME"]: tuple(r)[1:] for r in jobs.staging_key_audit(spark, data_dir).collect()}
    assert set(got) == set(KEY_COLUMNS)
    for name in ("order_header", "order_line"):
        # The key is the first of three derived columns, which stand last.
        keys = Counter(row[-3] for row in model.table(name, good, columns[name]))
        rows, unknown = sum(keys.values()), keys.pop(None, 0)
        assert got[name] == (KEY_COLUMNS[name], rows, unknown, len(keys), sum(n > 1 for n in keys.values()))


def test_alternate_mapping_has_its_columns_alone(spark, data_dir):
    rows = jobs.alternate_mapping_load(spark, data_dir).collect()
    assert {r["TABLE_NAME"] for r in rows} == set(TABLE_NAMES)
    mapped = {(r["table_name"], r["column_name"]) for r in arrow(data_dir, "alternate_map").to_pylist()}
    written = Counter((r["TABLE_NAME"], r["COLUMN_NAME"]) for r in rows)
    assert max(written.values()) == 1 and mapped <= set(written)
    assert all(0 <= r["FILLED"] <= r["ROW_COUNT"] for r in rows)


def test_paths_match_the_schema_in_any_case(spark):
    assert known_path(ORDER_DOCUMENT, "order.lineitems.CHARGES") == "order.lineItems.charges"
    assert known_path(ORDER_DOCUMENT, "order.giftCards") is None


def test_flattening_can_leave_out_rows_without_the_last_element(spark):
    rows = spark.sql("select 1 as id, named_struct('a', array(1, 2), 'b', array()) as o union all select 2, named_struct('a', array(), 'b', array(5))")
    assert flatten_arrays(rows, ["o.a", "o.b"]).count() == 3
    assert [r["id"] for r in flatten_arrays(rows, ["o.a", "o.b"], keep_empty=False).collect()] == [2]


def test_compared_loads_report_what_one_side_lacks(spark):
    def tables(*values):
        return {n: spark.createDataFrame([(v, "lineage") for v in values], "k string, DW_SOURCE_ID string") for n in TABLE_NAMES}

    got = compare_loads(tables("a", "a", None), tables("a", "b", "c")).collect()
    assert {tuple(r)[1:] for r in got} == {(2, 3, 1, 2)}
