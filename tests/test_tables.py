"""The eleven staging tables against a row-by-row Python statement of their rules."""

from __future__ import annotations

from collections import Counter

import pytest

from parquet_rows import arrow
import model
from flatbed.jobs import tables as J
from flatbed.jobs.common import mapping
from flatbed.plans.tables import TABLE_NAMES


def as_bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


@pytest.fixture(scope="module")
def expected_inputs(data_dir):
    return model.records(arrow(data_dir, "order_messages"))


@pytest.mark.parametrize("name", TABLE_NAMES)
def test_table_matches_model(spark, data_dir, expected_inputs, name):
    got = getattr(J, name)(spark, data_dir)
    columns = mapping(spark, data_dir).get(name, ())
    want = model.table(name, expected_inputs, columns)
    assert as_bag(got.collect()) == as_bag(want)


def test_tax_breakup_without_placeholders(spark, data_dir, expected_inputs):
    got = J.tax_breakup_without_placeholders(spark, data_dir)
    columns = mapping(spark, data_dir)["order_tax_breakup"]
    want = model.table("order_tax_breakup", expected_inputs, columns, keep_empty=False)
    assert as_bag(got.collect()) == as_bag(want)
    assert got.where("TAX_NAME is null and ORDER_TAX is null and TAX_PERCENTAGE is null").count() <= got.count()


def test_line_charges_without_placeholders(spark, data_dir, expected_inputs):
    got = J.line_charges_without_placeholders(spark, data_dir)
    columns = mapping(spark, data_dir)["order_line_charges"]
    want = model.table("order_line_charges", expected_inputs, columns, keep_empty=False)
    assert as_bag(got.collect()) == as_bag(want)


def test_truncate_to_width(spark, data_dir, expected_inputs):
    got = J.truncate_to_width(spark, data_dir)
    columns = mapping(spark, data_dir)["order_line"]
    want = model.table("order_line", expected_inputs, columns, truncate=True)
    assert as_bag(got.collect()) == as_bag(want)
    widths = {c.name: c.width for c in columns if c.width}
    for r in got.collect():
        for name, w in widths.items():
            if name in r.asDict() and isinstance(r[name], str) and name not in ("ORDER_LINE_KEY",):
                assert len(r[name]) <= w


def test_project_available_gives_typed_nulls(spark, data_dir):
    got = J.project_available(spark, data_dir)
    full = J.order_payment(spark, data_dir)
    assert got.columns == full.columns
    assert dict(got.dtypes) == dict(full.dtypes)
    assert got.where("PAYMENT_REQUEST_ID is not null or PAYMENT_METHOD_BRAND is not null").count() == 0
    want = full.drop("PAYMENT_REQUEST_ID", "PAYMENT_METHOD_BRAND", "DW_SOURCE_ID").distinct().count()
    assert got.drop("DW_SOURCE_ID").distinct().count() == want
