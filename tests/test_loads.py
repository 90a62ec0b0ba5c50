"""Batch loads: what is written, and that every record lands exactly once."""

from __future__ import annotations

import os

import pytest

import model
from flatbed.jobs.common import batch_time, records
from flatbed.plans import load as L
from flatbed.plans.mapping import MappedColumn
from flatbed.plans.tables import TABLE_NAMES


def _failing_on(table: str):
    def hook(batch_id: int, name: str) -> None:
        if name == table:
            raise RuntimeError("sink unavailable")  # a made-up sink failure

    return hook


def test_failed_batch_is_diverted_whole(spark, data_dir):
    from flatbed.jobs.common import batch_time, mapping, records
    from flatbed.session import run_dir

    out = run_dir(spark, "failed-batch")
    recs = records(spark, data_dir)
    audit = L.load_batch(
        spark, recs, mapping(spark, data_dir), out, batch_time(), on_error="dead_letter", after_write=_failing_on("order_line")
    )
    # The audit tells what is on disk after the diversion, one row per output.
    assert [a.table for a in audit] == [L.DEAD_LETTER, *TABLE_NAMES, L.SUCCESS_LEDGER]
    for a in audit:
        assert a.status == (L.OK if a.table == L.DEAD_LETTER else L.ERROR)
        folder = f"{out}/{a.table}/batch=0"
        assert a.rows == (spark.read.parquet(folder).count() if os.path.isdir(folder) else 0)
        assert a.rows == (recs.count() if a.table == L.DEAD_LETTER else 0)
    recorded = L.read_output(spark, out, L.BATCH_AUDIT).collect()
    assert {(r["TABLE_NAME"], r["STATUS"], r["ROW_COUNT"]) for r in recorded} == {(a.table, a.status, a.rows) for a in audit}


def test_failed_batch_raises_before_the_ledger(spark, data_dir):
    import os

    from flatbed.jobs.common import batch_time, mapping, records
    from flatbed.session import run_dir

    out = run_dir(spark, "failed-batch-raise")
    with pytest.raises(RuntimeError):
        L.load_batch(spark, records(spark, data_dir), mapping(spark, data_dir), out, batch_time(), after_write=_failing_on("order_tax_breakup"))
    assert not os.path.exists(f"{out}/{L.SUCCESS_LEDGER}")
    errors = [r for r in L.read_output(spark, out, L.BATCH_AUDIT).collect() if r["STATUS"] == L.ERROR]
    assert [r["TABLE_NAME"] for r in errors] == ["order_tax_breakup"]


def test_fingerprints_tell_rows_apart(spark, tmp_path):
    rows = [("a", None), (None, "a"), ("", "a")]
    prints = [L.write_measured(spark.createDataFrame([r], "x string, y string"), str(tmp_path / str(k))).fingerprint for k, r in enumerate(rows)]
    assert len(set(prints)) == 3
    both = [L.write_measured(spark.createDataFrame(rows[::step], "x string, y string").repartition(3), str(tmp_path / f"all{step}")) for step in (1, -1)]
    assert both[0] == both[1] and both[0].rows == 3


def test_mapped_table_is_audited_beside_the_order_tables(spark, data_dir, tmp_path):
    columns = {"sellers": (MappedColumn("SELLER_ID", "order.sellerId"),)}
    audit = L.load_batch(spark, records(spark, data_dir), columns, str(tmp_path), batch_time(), tables=["order_header"], further=["sellers"])
    assert [(a.table, a.status) for a in audit] == [(name, "OK") for name in ("dead_letter", "order_header", "sellers", "success_ledger")]
    written = L.read_output(spark, str(tmp_path), "sellers")
    assert written.columns == ["SELLER_ID", "DW_SOURCE_ID"]
    assert written.select("SELLER_ID").distinct().count() == written.count()
