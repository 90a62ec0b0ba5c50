"""The order staging tables as jobs over a folder of tables.

Each function takes a session and the folder holding ``order_messages`` and
``column_map`` and returns the staging table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatbed.jobs.common import batch_time, good, mapping
from flatbed.plans import tables as T
from flatbed.sources.schema import ORDER_DOCUMENT, without_paths


def _table(spark: SparkSession, data_dir: str, spec: T.TableSpec, **options) -> DataFrame:
    schema = options.pop("schema", ORDER_DOCUMENT)
    docs = good(spark, data_dir, schema)
    return T.build_table(docs, spec, mapping(spark, data_dir).get(spec.name, ()), batch_time(), schema=schema, **options)


def order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order version, with header key, reference number and billing key."""
    return _table(spark, data_dir, T.ORDER_HEADER)


def order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line, with line key, units ordered and ship-to key."""
    return _table(spark, data_dir, T.ORDER_LINE)


def related_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per related order line, with a composite key."""
    return _table(spark, data_dir, T.RELATED_ORDERS)


def order_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment method, with account number and lenient key."""
    return _table(spark, data_dir, T.ORDER_PAYMENT)


def order_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line, subline, charge and discount, with promotion attributes by name."""
    return _table(spark, data_dir, T.ORDER_PROMOTION)


def order_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name/value attribute of five document scopes."""
    return _table(spark, data_dir, T.ORDER_REFERENCES)


def order_tax_breakup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line, subline, charge, tax and discount."""
    return _table(spark, data_dir, T.ORDER_TAX_BREAKUP)


def order_line_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per relationship between two lines of an order."""
    return _table(spark, data_dir, T.ORDER_LINE_RELATIONSHIP)


def order_customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per address of each order."""
    return _table(spark, data_dir, T.ORDER_CUSTOMER_INFO)


def order_line_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line, subline, charge and discount, with reference and original amount."""
    return _table(spark, data_dir, T.ORDER_LINE_CHARGES)


def order_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subline of each line, with status quantity and rank."""
    return _table(spark, data_dir, T.ORDER_LINE_STATUS)


def tax_breakup_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tax breakup with rows dropped whose own tax is NULL."""
    return _table(spark, data_dir, T.ORDER_TAX_BREAKUP, keep_empty=False)


def line_charges_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line charges with rows dropped whose own charge is NULL."""
    return _table(spark, data_dir, T.ORDER_LINE_CHARGES, keep_empty=False)


def truncate_to_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with mapped text cut to the widths the mapping declares."""
    return _table(spark, data_dir, T.ORDER_LINE, truncate=True)


# The payment fields a producer may leave out, for reading documents without them.
OPTIONAL_PAYMENT_PATHS = ("order.paymentMethods.paymentRequestId", "order.paymentMethods.brand")


def project_available(spark: SparkSession, data_dir: str, removed: tuple[str, ...] = OPTIONAL_PAYMENT_PATHS) -> DataFrame:
    """Order payments read with a schema lacking some mapped paths; those columns are typed NULLs."""
    return _table(spark, data_dir, T.ORDER_PAYMENT, schema=without_paths(ORDER_DOCUMENT, list(removed)))
