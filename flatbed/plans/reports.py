"""Reports over order documents and over the staging tables built from them.

Sales and tax count each order once, by its latest version.  Every report
folds rows inside each task before it shuffles them, so a busy seller or a
frequent attribute reaches the next stage as a few partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.functions.values import as_instant, as_money
from flatbed.operators.dedup import OFFSET, PARTITION
from flatbed.operators.flatten import flatten_arrays
from flatbed.operators.totals import child_sum_in_array
from flatbed.plans.tables import LINEAGE, TABLE_NAMES
from flatbed.plans.upsert import RANK, UPDATED_AT, latest_per_key, updated_at, with_rank
from flatbed.sources.schema import ORDER_DOCUMENT

AMOUNT_TYPE = "decimal(27,2)"

# Where documents keep name/value attributes, by the name of the scope.
ATTRIBUTE_LISTS = {
    "ORDER": "order.customAttributes",
    "CHARGES": "order.charges.customAttributes",
    "LINE": "order.lineItems.customAttributes",
    "LINE_CHARGES": "order.lineItems.charges.customAttributes",
    "PAYMENT": "order.paymentMethods.customAttributes",
    "DISCOUNT": "order.lineItems.charges.discounts.customAttributes",
}


def values_at(base: Column, dtype: T.DataType, steps: Sequence[str]) -> Column:
    """Every value at a path below ``base``, one for each array element passed on the way, as an array."""
    if not steps:
        return F.array(base)
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        return F.coalesce(F.flatten(F.transform(base, lambda x: values_at(x, element, steps))), F.array())
    assert isinstance(dtype, T.StructType)
    return values_at(base[steps[0]], dtype[steps[0]].dataType, steps[1:])


def document_values(path: str) -> Column:
    """Every value at a document path, as one array for each record."""
    first, *rest = path.split(".")
    return values_at(F.col(first), ORDER_DOCUMENT[first].dataType, rest)


def attribute_marks(scope: str, path: str) -> Column:
    """What one record adds to the catalog for one scope.

    One entry for each attribute, one for each name that the record has, and
    one for each name that a single list repeats.
    """

    def entry(name: Column, value: Column, elements: int, messages: int, repeated: int) -> Column:
        return F.struct(
            F.lit(scope).alias("SCOPE"),
            name.alias("ATTRIB_NAME"),
            value.alias("value"),
            F.lit(elements).alias("elements"),
            F.lit(messages).alias("messages"),
            F.lit(repeated).alias("repeated"),
        )

    none = F.lit(None).cast("string")
    lists = F.transform(document_values(path), lambda bag: F.filter(F.coalesce(bag, F.array()), lambda a: a.isNotNull()))
    attributes = F.flatten(lists)

    def repeated_names(bag: Column) -> Column:
        names = F.transform(bag, lambda a: a["name"])
        return F.filter(F.array_distinct(names), lambda n: F.size(F.filter(names, lambda m: m.eqNullSafe(n))) > 1)

    return F.concat(
        F.transform(attributes, lambda a: entry(a["name"], a["value"], 1, 0, 0)),
        F.transform(F.array_distinct(F.transform(attributes, lambda a: a["name"])), lambda n: entry(n, none, 0, 1, 0)),
        F.transform(F.flatten(F.transform(lists, repeated_names)), lambda n: entry(n, none, 0, 0, 1)),
    )


def attribute_catalog(good: DataFrame) -> DataFrame:
    """Which attribute names occur in which scope, and how often.

    Names are compared exactly, so that a misspelt one, which a lookup by name
    misses, shows as a row of its own.  Columns: SCOPE, ATTRIB_NAME (NULL for
    attributes without a name), ELEMENTS, MESSAGES (records that have it),
    DISTINCT_VALUES, REPEATED_LISTS (lists that hold the name more than once).
    """
    marks = F.concat(*[attribute_marks(scope, path) for scope, path in ATTRIBUTE_LISTS.items()])
    return (
        good.select(F.inline(marks))
        .groupBy("SCOPE", "ATTRIB_NAME")
        .agg(
            F.sum("elements").cast("long").alias("ELEMENTS"),
            F.sum("messages").cast("long").alias("MESSAGES"),
            F.count_distinct("value").alias("DISTINCT_VALUES"),
            F.sum("repeated").cast("long").alias("REPEATED_LISTS"),
        )
    )


# Lines with the arrays that price them.
PRICED_ARRAYS = (
    "order.lineItems",
    "order.lineItems.charges",
    "order.lineItems.charges.taxes",
    "order.lineItems.charges.discounts",
)


def priced_lines(good: DataFrame, paths: Sequence[str] = PRICED_ARRAYS, keep_empty: bool = True) -> DataFrame:
    """Lines with their charges, taxes and discounts in one wide table.

    Each tax of a charge meets each of its discounts; an empty array keeps one
    row with NULL there and below.  ``paths`` must name the four arrays above,
    parents first, in any case; others multiply the rows further.
    """
    flat = flatten_arrays(good, paths, keep_empty, ORDER_DOCUMENT)
    return flat.select(
        F.col("partition").alias("MSG_PARTITION"),
        F.col("offset").alias("MSG_OFFSET"),
        F.col("order_lineItems.lineNo").alias("LINE_NO"),
        F.col("order_lineItems_charges.id").alias("CHARGE_ID"),
        F.col("order_lineItems_charges_taxes.taxName").alias("TAX_NAME"),
        as_money(F.col("order_lineItems_charges_taxes.amount")).alias("TAX_AMOUNT"),
        F.col("order_lineItems_charges_discounts.id").alias("DISCOUNT_ID"),
    )


def current_orders(good: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """The given columns of each order's latest version, with SELLER_ID and ORDER_ID."""
    order = F.col("order")
    rows = good.select(
        order["sellerId"].alias("SELLER_ID"),
        order["id"].alias("ORDER_ID"),
        updated_at(order).alias(UPDATED_AT),
        F.col("partition").alias(PARTITION),
        F.col("offset").alias(OFFSET),
        *columns,
    )
    return latest_per_key(with_rank(rows)).drop(RANK, UPDATED_AT, PARTITION, OFFSET)


def total(amount: str) -> Column:
    """Sum of an amount, in which NULL counts as 0."""
    return F.sum(F.coalesce(F.col(amount), F.lit(0).cast("decimal(17,2)"))).cast(AMOUNT_TYPE)


def tax_by_jurisdiction(good: DataFrame) -> DataFrame:
    """Tax ordered and invoiced in each jurisdiction over all current orders.

    Taken from the documents, where each tax stands once; the tax breakup table
    repeats a tax for every subline and discount beside it.
    """
    order = F.col("order")
    taxes = F.transform(
        F.filter(document_values("order.lineItems.charges.taxes"), lambda t: t.isNotNull()),
        lambda bag: F.transform(
            F.filter(bag, lambda t: t.isNotNull()),
            lambda t: F.struct(
                t["jurisdictionLevel"].alias("JURISDICTION_LEVEL"),
                t["jurisdiction"].alias("JURISDICTION_NAME"),
                as_money(t["amount"]).alias("amount"),
                as_money(t["invoicedTax"]).alias("invoiced"),
            ),
        ),
    )
    current = current_orders(
        good, [order["type"].alias("ORDER_TYPE"), order["priceInfo"]["currency"].alias("CURRENCY"), F.flatten(taxes).alias("taxes")]
    )
    return (
        current.select("SELLER_ID", "ORDER_ID", "ORDER_TYPE", "CURRENCY", F.inline("taxes"))
        .groupBy("JURISDICTION_LEVEL", "JURISDICTION_NAME", "ORDER_TYPE", "CURRENCY")
        .agg(
            F.count(F.lit(1)).alias("TAX_ENTRIES"),
            F.count_distinct(F.struct("SELLER_ID", "ORDER_ID")).alias("ORDERS"),
            total("amount").alias("ORDER_TAX"),
            total("invoiced").alias("INVOICED_TAX"),
        )
    )


def seller_daily_sales(good: DataFrame) -> DataFrame:
    """Orders, units, order value and tax for each seller, order type, currency and UTC day of creation.

    Units are counted over the lines as the order line table states them.
    Order types stand apart: returns are not taken off sales.
    """
    order = F.col("order")

    def units(line: Column) -> Column:
        return F.coalesce(child_sum_in_array(line["sublineItems"], "quantity"), line["quantity"], F.lit(0)).cast("long")

    zero = F.lit(0).cast("long")
    created = F.to_utc_timestamp(as_instant(order["createTimestamp"]), F.current_timezone())
    current = current_orders(
        good,
        [
            order["type"].alias("ORDER_TYPE"),
            order["priceInfo"]["currency"].alias("CURRENCY"),
            created.cast("date").alias("ORDER_DATE"),
            F.coalesce(F.aggregate(order["lineItems"], zero, lambda acc, line: acc + units(line)), zero).alias("units"),
            as_money(order["orderTotal"]["total"]).alias("sales"),
            as_money(order["orderTotal"]["tax"]).alias("tax"),
        ],
    )
    return current.groupBy("SELLER_ID", "ORDER_TYPE", "CURRENCY", "ORDER_DATE").agg(
        F.count(F.lit(1)).alias("ORDERS"),
        F.sum("units").cast("long").alias("UNITS"),
        total("sales").alias("SALES_AMT"),
        total("tax").alias("TAX_AMT"),
    )


# The key column of each staging table that has one.
KEY_COLUMNS = {
    "order_header": "ORDER_HEADER_KEY",
    "order_line": "ORDER_LINE_KEY",
    "related_orders": "RELATED_ORDER_KEY",
    "order_payment": "PAYMENT_KEY",
    "order_promotion": "PROMOTION_KEY",
    "order_references": "REFERENCE_KEY",
    "order_tax_breakup": "TAX_BREAKUP_KEY",
    "order_line_relationship": "RELATED_ORDER_KEY",
    "order_line_charges": "LINE_CHARGES_KEY",
    "order_line_status": "ORDER_LINE_STATUS_KEY",
}


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and repeated keys of each table, to know before merging tables on them."""

    def audit(name: str, key: str) -> DataFrame:
        known = F.col("key").isNotNull()
        sizes = tables[name].groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        return sizes.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("ROW_COUNT"),
            F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("NULL_KEYS"),
            F.count(F.when(known, 1)).alias("DISTINCT_KEYS"),
            F.count(F.when(known & (F.col("n") > 1), 1)).alias("REPEATED_KEYS"),
        ).select(F.lit(name).alias("TABLE_NAME"), F.lit(key).alias("KEY_COLUMN"), "*")

    return reduce(DataFrame.unionByName, [audit(name, key) for name, key in KEY_COLUMNS.items()])


def column_fill(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, and in how many of them each column is filled (empty text is)."""

    def fill(name: str, table: DataFrame) -> DataFrame:
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"c{i}") for i, c in enumerate(table.columns)])
        columns = [
            F.struct(
                F.lit(name).alias("TABLE_NAME"),
                F.lit(i + 1).alias("COLUMN_NO"),
                F.lit(c).alias("COLUMN_NAME"),
                F.col("rows").alias("ROW_COUNT"),
                F.col(f"c{i}").alias("FILLED"),
            )
            for i, c in enumerate(table.columns)
        ]
        return counts.select(F.inline(F.array(*columns)))

    return reduce(DataFrame.unionByName, [fill(name, table) for name, table in tables.items()])


def compare_loads(batch: dict[str, DataFrame], stream: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of each table in two loads, and those that only one of them has.

    Lineage ids are left out: they name the batch that a record came in.
    """

    def compare(name: str) -> DataFrame:
        columns = [c for c in batch[name].columns if c != LINEAGE]
        sides = batch[name].select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_s")).unionByName(
            stream[name].select(*columns, F.lit(0).alias("_b"), F.lit(1).alias("_s"))
        )
        rows = sides.groupBy(*columns).agg(F.max("_b").alias("_b"), F.max("_s").alias("_s"))
        return rows.agg(
            F.count(F.when(F.col("_b") == 1, 1)).alias("BATCH_ROWS"),
            F.count(F.when(F.col("_s") == 1, 1)).alias("STREAM_ROWS"),
            F.count(F.when(F.col("_s") == 0, 1)).alias("ONLY_IN_BATCH"),
            F.count(F.when(F.col("_b") == 0, 1)).alias("ONLY_IN_STREAM"),
        ).select(F.lit(name).alias("TABLE_NAME"), "*")

    return reduce(DataFrame.unionByName, [compare(name) for name in TABLE_NAMES])


def compare_audits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Whether two loads put the same rows into each order table: TABLE_NAME, ROWS_BEFORE, ROWS_AFTER, SAME.

    Reads only the audits: rows and fingerprints of all batches of a load are
    summed, so loads may be cut into batches differently.  Rows count with all
    their columns, lineage ids included.
    """

    def totals(audit: DataFrame, name: str) -> DataFrame:
        written = audit.where(F.col("TABLE_NAME").isin(list(TABLE_NAMES)) & (F.col("STATUS") == "OK"))
        sums = [F.sum("ROW_COUNT").alias(f"ROWS_{name}"), F.sum(F.col("FINGERPRINT").cast("decimal(38,0)")).alias(name)]
        return written.groupBy(F.lower("TABLE_NAME").alias("TABLE_NAME")).agg(*sums)

    both = totals(before, "BEFORE").join(totals(after, "AFTER"), "TABLE_NAME", "full")
    rows = [F.coalesce(f"ROWS_{name}", F.lit(0)).cast("long").alias(f"ROWS_{name}") for name in ("BEFORE", "AFTER")]
    same = F.col("ROWS_BEFORE").eqNullSafe(F.col("ROWS_AFTER")) & F.col("BEFORE").eqNullSafe(F.col("AFTER"))
    return both.select("TABLE_NAME", *rows, same.alias("SAME"))
