"""Queries against the DuckDB statements of what they return."""

from __future__ import annotations

from flatbed.jobs import records
from sql_rows import frame_bag, sql_bag


def test_decode_envelope(spark, data_dir):
    got = records.decode_envelope(spark, data_dir)
    assert frame_bag(got) == sql_bag(data_dir, records.DECODE_ENVELOPE_SQL)
