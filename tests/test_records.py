"""Record-level jobs and analyses against plain-Python statements of their results."""

from __future__ import annotations

import hashlib
from collections import Counter
from decimal import Decimal

import pytest

from parquet_rows import arrow
import model
from flatbed.jobs import records as R
from flatbed.jobs.common import mapping
from flatbed.plans.mapping import mapping_rows
from flatbed.session import read_table


@pytest.fixture(scope="module")
def recs(data_dir):
    return model.records(arrow(data_dir, "order_messages"))


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_dead_letters(spark, data_dir, recs):
    got = R.dead_letter(spark, data_dir).collect()
    want = [(r["order_id"], r["partition"], r["offset"], r["text"], r["reason"]) for r in recs if r["reason"]]
    assert bag(got) == bag(want)


def test_ledger_and_archive_cover_every_record(spark, data_dir, recs):
    ledger = R.ledger(spark, data_dir).collect()
    assert bag(ledger) == bag((r["order_id"], r["partition"], r["offset"]) for r in recs if r["reason"] is None)
    archive = R.archive(spark, data_dir).collect()
    assert bag(archive) == bag((r["order_id"], r["partition"], r["offset"], r["text"]) for r in recs)
    dead = {(r.MSG_PARTITION, r.MSG_OFFSET) for r in R.dead_letter(spark, data_dir).collect()}
    loaded = {(r.MSG_PARTITION, r.MSG_OFFSET) for r in ledger}
    assert not dead & loaded
    assert len(dead | loaded) == len(recs)


def test_decode_envelope(spark, data_dir, recs):
    got = R.decode_envelope(spark, data_dir)
    assert got.columns == ["partition", "offset", "timestamp", "value"]
    assert bag((r.partition, r.offset, r.value) for r in got.collect()) == bag((r["partition"], r["offset"], r["text"]) for r in recs)


def test_unwrap_document(spark, data_dir, recs):
    got = R.unwrap_document(spark, data_dir).collect()
    want = []
    for r in model.good(recs):
        d, o = r["doc"], r["doc"]["order"]
        lines = o.get("lineItems")
        want.append(
            (r["partition"], r["offset"], d.get("topicName"), model.get(d, "customAttributes.ORDER_REQUEST_ORIGIN"),
             o.get("sellerId"), o.get("id"), len(lines) if isinstance(lines, list) else None)
        )
    assert bag(got) == bag(want)


def test_first_available(spark, data_dir, recs):
    got = R.first_available(spark, data_dir).collect()
    want = []
    for r in model.good(recs):
        o = r["doc"]["order"]
        want.append((r["partition"], r["offset"], o["id"], o.get("hfrNumber") if o.get("hfrNumber") is not None else o.get("raNumber")))
    assert bag(got) == bag(want)


def test_project_mapping_is_header_mapping_per_record(spark, data_dir, recs):
    got = R.project_mapping(spark, data_dir)
    cols = [c for c in mapping(spark, data_dir)["order_header"] if c.position <= 17]
    assert got.columns == ["MSG_PARTITION", "MSG_OFFSET"] + [c.name for c in cols]
    want = [(r["partition"], r["offset"], *model.mapped({"order_doc": r["doc"]}, cols)) for r in model.good(recs)]
    assert bag(got.collect()) == bag(want)


def _count_or_one(a):
    return max(len(a), 1) if isinstance(a, list) else 1


def _brute_flat(o, inner_only=False):
    """Rows of the explode-outer product of the eleven arrays, counted by walking it."""
    n = 0
    for _a in model.elements(o.get("addresses")):
        for _p in model.elements(o.get("paymentMethods")):
            for ro in model.elements(o.get("relatedOrders")):
                for _rl in model.elements((ro or {}).get("relatedLines")):
                    for _s in model.elements(o.get("lineItemRelationships")):
                        for li in model.elements(o.get("lineItems")):
                            for _sub in model.elements((li or {}).get("sublineItems")):
                                for ch in model.elements((li or {}).get("charges")):
                                    for _t in model.elements((ch or {}).get("taxes")):
                                        for d in model.elements((ch or {}).get("discounts")):
                                            for at in model.elements((d or {}).get("customAttributes")):
                                                if not inner_only or at is not None:
                                                    n += 1
    return n


@pytest.mark.parametrize("inner_only", [False, True])
def test_flatten_sizes_equal_brute_force_explode(spark, data_dir, recs, inner_only):
    fn = R.flatten_all_arrays_inner if inner_only else R.flatten_all_arrays
    got = {(r.MSG_PARTITION, r.MSG_OFFSET): r.FLAT_ROWS for r in fn(spark, data_dir).collect()}
    for r in model.good(recs):
        assert got[(r["partition"], r["offset"])] == _brute_flat(r["doc"]["order"], inner_only)


def _has_value(obj, steps):
    if isinstance(obj, list):
        return any(_has_value(x, steps) for x in obj)
    if not steps:
        return obj is not None
    if not isinstance(obj, dict):
        return False
    return _has_value(obj.get(steps[0]), steps[1:])


def test_mapping_coverage(spark, data_dir, recs):
    got = {r.POSITION: r for r in R.mapping_coverage(spark, data_dir).collect()}
    rows = mapping_rows(read_table(spark, data_dir, "column_map"))
    assert len(got) == len(rows)
    for pos, table, column, path in rows:
        want = sum(_has_value(r["doc"], path.split(".")) for r in model.good(recs))
        assert (got[pos].TABLE_NAME, got[pos].COLUMN_NAME, got[pos].MESSAGES) == (table, column, want)


def test_duplicate_messages(spark, data_dir, recs):
    got = R.duplicate_messages(spark, data_dir).collect()
    groups = {}
    for r in model.good(recs):
        h = hashlib.sha256(r["raw"]).hexdigest()
        first, oid, n = groups.get(h, ((r["partition"], r["offset"]), r["order_id"], 0))
        if (r["partition"], r["offset"]) < first:
            first, oid = (r["partition"], r["offset"]), r["order_id"]
        groups[h] = (first, oid, n + 1)
    want = [(f[0], f[1], oid, n) for f, oid, n in groups.values()]
    assert bag(got) == bag(want)


def _good_lines(recs):
    for r in model.good(recs):
        o = r["doc"]["order"]
        for li in model.inner(o.get("lineItems")):
            if li is not None:
                yield r, o, li


def test_distinct_sublines(spark, data_dir, recs):
    want = Counter()
    for _r, o, li in _good_lines(recs):
        for s in model.inner(li.get("sublineItems")):
            if s is not None:
                want[(o.get("sellerId"), o.get("id"), li.get("lineNo"), s.get("sublineNo"), s.get("quantity"),
                      s.get("statusRank"), s.get("statusDate"), s.get("sendBackorderNotification"))] += 1
    got = {tuple(r)[:-1]: r.OCCURRENCES for r in R.distinct_sublines(spark, data_dir).collect()}
    assert got == dict(want)


def test_line_subline_sum_and_mismatch(spark, data_dir, recs):
    sums, mism = set(), set()
    for _r, o, li in _good_lines(recs):
        total = model.distinct_sum(li.get("sublineItems"))
        sums.add((o.get("sellerId"), o.get("id"), li.get("lineNo"), total if total is not None else li.get("quantity")))
        if total is not None and (li.get("quantity") is None or li.get("quantity") != total):
            mism.add((o.get("sellerId"), o.get("id"), li.get("lineNo"), li.get("quantity"), total))
    got_sums = [tuple(r) for r in R.line_subline_sum(spark, data_dir).collect()]
    assert len(got_sums) == len(set(got_sums)) and set(got_sums) == sums
    got_mism = [tuple(r) for r in R.line_quantity_mismatch(spark, data_dir).collect()]
    assert len(got_mism) == len(set(got_mism)) and set(got_mism) == mism


def test_line_totals_three_ways(spark, data_dir, recs):
    want = set()
    for _r, o, li in _good_lines(recs):
        total = model.distinct_sum(li.get("sublineItems"))
        subs = []
        for s in model.elements(li.get("sublineItems")):
            if s not in subs:
                subs.append(s)
        for s in subs:
            want.add((o.get("sellerId"), o.get("id"), li.get("lineNo"), (s or {}).get("sublineNo"), (s or {}).get("quantity"), total))
    for fn in (R.line_total_join, R.line_total_broadcast_join, R.line_total_window):
        got = [tuple(r) for r in fn(spark, data_dir).collect()]
        assert len(got) == len(set(got)), fn.__name__
        assert set(got) == want, fn.__name__


def test_promotion_attributes_by_position(spark, data_dir, recs):
    def at(bag_, i, name):
        items = model.inner(bag_)
        a = items[i] if i < len(items) else None
        return a.get("value") if isinstance(a, dict) and a.get("name") == name else None

    want = set()
    for _r, o, li in _good_lines(recs):
        for ch in model.inner(li.get("charges")):
            if ch is None:
                continue
            for d in model.inner(ch.get("discounts")):
                if d is None:
                    continue
                b = d.get("customAttributes")
                want.add((o.get("sellerId"), o.get("id"), li.get("lineNo"), ch.get("id"), d.get("id"),
                          at(b, 0, "promoCode"), at(b, 1, "promoDescription"), at(b, 2, "promoId")))
    got = [tuple(r) for r in R.promotion_attributes_by_position(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_round_tax_percentage(spark, data_dir, recs):
    want = Counter()
    for _r, _o, li in _good_lines(recs):
        for ch in model.inner(li.get("charges")):
            for t in model.inner((ch or {}).get("taxes")):
                want[model.rate((t or {}).get("taxPercentage"))] += 1
    got = {r.TAX_PERCENTAGE: (r.TAX_PERCENTAGE_2, r.TAX_ROWS) for r in R.round_tax_percentage(spark, data_dir).collect()}
    assert {k: v[1] for k, v in got.items()} == dict(want)
    for k, (two, _) in got.items():
        assert two == (None if k is None else model.money(k))
    if Decimal("8.875000") in got:
        assert got[Decimal("8.875000")][0] == Decimal("8.88")
