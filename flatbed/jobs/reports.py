"""Reports over a folder of tables: attributes, sales, tax and checks of the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatbed.jobs.common import batch_time, good, records
from flatbed.jobs.loads import run_batch_load
from flatbed.plans import load as L
from flatbed.plans import purchases, reports
from flatbed.plans.mapping import read_column_map
from flatbed.plans.tables import TABLE_NAMES
from flatbed.session import read_table, run_dir


def loaded_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The order tables that a load wrote below a folder."""
    return {name: L.read_output(spark, out_dir, name) for name in TABLE_NAMES}


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name/value attributes occur where in the documents, and how often."""
    return reports.attribute_catalog(good(spark, data_dir))


def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with their charges, taxes and discounts in one wide table."""
    return reports.priced_lines(good(spark, data_dir))


def tax_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ordered and invoiced in each jurisdiction, each tax of each current order once."""
    return reports.tax_by_jurisdiction(good(spark, data_dir))


def seller_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, value and tax for each seller and day, from the latest version of each order."""
    return reports.seller_daily_sales(good(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every current order costs beside what was authorised, charged and refunded for it."""
    return purchases.payment_reconciliation(good(spark, data_dir))


def status_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each seller's sublines stay in one status before the next."""
    return purchases.status_lead_times(good(spark, data_dir))


def order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders tied together by returns, exchanges and splits."""
    return purchases.order_families(good(spark, data_dir))


def staging_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated keys in each order table of a batch load."""
    out, _ = run_batch_load(spark, data_dir)
    return reports.key_audit(loaded_tables(spark, out))


def alternate_mapping_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order tables with the columns of the older mapping alone; one row per table and column."""
    columns = read_column_map(read_table(spark, data_dir, "alternate_map"), mappings=None)
    out = run_dir(spark, "alternate-mapping-load")
    L.load_batch(spark, records(spark, data_dir), columns, out, batch_time(), spread=True)
    return reports.column_fill(loaded_tables(spark, out))
