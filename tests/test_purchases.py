"""Payments, statuses and families of orders, against the same figures worked out record by record."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest

import model
from flatbed.jobs import reports as jobs
from flatbed.operators.components import connected
from flatbed.operators.medians import exact_medians
from parquet_rows import arrow
from test_reports import bag, present


@pytest.fixture(scope="module")
def good(data_dir):
    return model.good(model.records(arrow(data_dir, "order_messages")))


def groups(edges) -> dict:
    """The smallest node that each node reaches, by walking the graph."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_families_of_orders(spark, data_dir, good):
    links, sent = [], set()
    for r in good:
        order = r["doc"]["order"]
        seller = order.get("sellerId")
        node = (seller is not None, seller or "", order["id"])
        sent.add(node)
        links += [(node, (*node[:2], o["id"])) for o in present(order.get("relatedOrders")) if o.get("id") is not None]
    family = groups(links + [(n, n) for n in sent])
    sizes = Counter(family.values())
    want = Counter((n[1] if n[0] else None, n[2], first[2], sizes[first], n in sent) for n, first in family.items())
    assert bag(jobs.order_families(spark, data_dir)) == want


def test_connected_in_chains_stars_and_random_graphs(spark):
    draw = random.Random(5)
    edges = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1200)]
    edges += [(draw.randrange(2000, 2400), draw.randrange(2000, 2400)) for _ in range(180)]
    part = {r.node: r.part for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    least = {}
    for node, p in sorted(part.items()):
        least.setdefault(p, node)
    assert {node: least[p] for node, p in part.items()} == groups(edges)
    assert connected(spark.createDataFrame([], "a long, b long")).collect() == []


def test_exact_medians(spark):
    draw = random.Random(6)
    values = {k: [draw.randrange(-50, 50) for _ in range(n)] for k, n in (("a", 1), ("b", 2), ("c", 40), ("d", 77))}
    rows = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "key string, value long")
    for width in (1, 7, 1000):
        assert {r.key: r.median for r in exact_medians(rows, "key", "value", width).collect()} == {
            k: statistics.median(own) for k, own in values.items()
        }
