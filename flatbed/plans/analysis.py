"""Checks and measures over good order documents.

Every function takes good documents (see ``messages.good_documents``) and
returns a DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.functions.attributes import attribute_at
from flatbed.functions.values import as_rate, round_measure
from flatbed.operators.flatten import count_or_one, sum_over
from flatbed.operators.totals import (
    child_sum,
    child_sum_in_array,
    distinct_children,
    join_rollup,
    join_rollup_broadcast,
    partition_total,
)
from flatbed.session import materialize
from flatbed.sources.messages import select_where
from flatbed.sources.schema import ORDER_DOCUMENT, field_at


def _coords() -> list[Column]:
    return [F.col("partition").alias("MSG_PARTITION"), F.col("offset").alias("MSG_OFFSET")]


def first_available(good: DataFrame) -> DataFrame:
    """The reference number from hfrNumber, else raNumber, chosen row by row."""
    order = F.col("order")
    return good.select(
        *_coords(),
        order["id"].alias("ORDER_ID"),
        F.coalesce(order["hfrNumber"], order["raNumber"]).alias("HFR_NUMBER"),
    )


def _sum_or_one(arr: Column, per_element) -> Column:
    """Sum of ``per_element`` over an array; a missing, NULL or empty array counts as one NULL element."""
    return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, sum_over(arr, per_element)).otherwise(F.lit(1).cast("long"))


def flat_rows(order: Column) -> Column:
    """Rows per document when all eleven arrays are exploded together, keeping empty ones.

    Computed from array sizes, without exploding: addresses × payments ×
    (related lines over related orders) × line relationships × (per line:
    sublines × per charge: taxes × per discount: attributes).  A missing,
    NULL or empty array counts as one element; a NULL element has empty children.
    """
    a = count_or_one(order["addresses"])
    p = count_or_one(order["paymentMethods"])
    s = count_or_one(order["lineItemRelationships"])
    r = _sum_or_one(order["relatedOrders"], lambda ro: count_or_one(ro["relatedLines"]))

    def per_charge(c: Column) -> Column:
        return count_or_one(c["taxes"]) * _sum_or_one(c["discounts"], lambda d: count_or_one(d["customAttributes"]))

    lines = _sum_or_one(order["lineItems"], lambda li: count_or_one(li["sublineItems"]) * _sum_or_one(li["charges"], per_charge))
    return a * p * r * s * lines


def flat_rows_inner(order: Column) -> Column:
    """As ``flat_rows``, dropping rows whose innermost element (the discount
    attribute) is NULL: NULL or missing lines, charges, discounts and
    attributes contribute nothing."""
    a = count_or_one(order["addresses"])
    p = count_or_one(order["paymentMethods"])
    s = count_or_one(order["lineItemRelationships"])
    r = _sum_or_one(order["relatedOrders"], lambda ro: count_or_one(ro["relatedLines"]))

    def non_null(arr: Column) -> Column:
        return F.filter(arr, lambda x: x.isNotNull())

    def per_discount(d: Column) -> Column:
        return F.coalesce(F.size(non_null(d["customAttributes"])), F.lit(0)).cast("long")

    def per_charge(c: Column) -> Column:
        return count_or_one(c["taxes"]) * sum_over(non_null(c["discounts"]), per_discount)

    def per_line(li: Column) -> Column:
        return count_or_one(li["sublineItems"]) * sum_over(non_null(li["charges"]), per_charge)

    lines = sum_over(non_null(order["lineItems"]), per_line)
    return a * p * r * s * lines


def flatten_size(good: DataFrame, inner: bool = False) -> DataFrame:
    """One row per good record: MSG_PARTITION, MSG_OFFSET, FLAT_ROWS."""
    rows = flat_rows_inner(F.col("order")) if inner else flat_rows(F.col("order"))
    return good.select(*_coords(), rows.cast("long").alias("FLAT_ROWS"))


def has_value(base: Column, dtype: T.DataType, steps: Sequence[str]) -> Column:
    """Whether a path below ``base`` holds at least one non-NULL value, across array elements."""
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        return F.coalesce(F.exists(base, lambda x: has_value(x, element, steps)), F.lit(False))
    if not steps:
        return base.isNotNull()
    assert isinstance(dtype, T.StructType)
    head, rest = steps[0], steps[1:]
    if head not in dtype.fieldNames():
        return F.lit(False)
    return has_value(base[head], dtype[head].dataType, rest)


def path_present(path: str, schema: T.StructType = ORDER_DOCUMENT) -> Column:
    """Per record, whether the dotted document path holds a value anywhere."""
    steps = path.split(".")
    if field_at(schema, path) is None:
        return F.lit(False)
    root = schema[steps[0]]
    return has_value(F.col(steps[0]), root.dataType, steps[1:])


def mapping_coverage(good: DataFrame, rows: Sequence[tuple[int, str, str, str]], schema: T.StructType = ORDER_DOCUMENT) -> DataFrame:
    """For each mapping row, the number of good records with a value at its path.

    One pass: a count per path is summed (partial sums before the shuffle),
    and the single result row is turned into one row per mapping row.
    """
    sums = good.agg(
        *[F.sum(path_present(path, schema).cast("long")).alias(f"m{i}") for i, (_, _, _, path) in enumerate(rows)]
    )
    entries = [
        F.struct(
            F.lit(pos).cast("long").alias("POSITION"),
            F.lit(table).alias("TABLE_NAME"),
            F.lit(column).alias("COLUMN_NAME"),
            F.lit(path).alias("JSON_PATH"),
            F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("long").alias("MESSAGES"),
        )
        for i, (pos, table, column, path) in enumerate(rows)
    ]
    return sums.select(F.inline(F.array(*entries)))


def duplicate_messages(classified: DataFrame) -> DataFrame:
    """Groups of byte-identical good messages: the first copy and the number of copies.

    Messages are grouped on the SHA-256 digest of their bytes, so only 32
    bytes per record are shuffled, not the message itself.
    """
    good = select_where(
        classified,
        F.col("reason").isNull(),
        [
            F.sha2(F.col("raw_value").cast("binary"), 256).alias("_digest"),
            F.col("partition"),
            F.col("offset"),
            F.col("order_id"),
        ],
    )
    first = F.min(F.struct(F.col("partition"), F.col("offset"), F.col("order_id")))
    return (
        good.groupBy("_digest")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("COPIES"))
        .select(
            F.col("_first.partition").alias("FIRST_PARTITION"),
            F.col("_first.offset").alias("FIRST_OFFSET"),
            F.col("_first.order_id").alias("ORDER_ID"),
            "COPIES",
        )
    )


def _lines(good: DataFrame, with_position: bool = False) -> DataFrame:
    """Good records × their non-NULL lines."""
    order = F.col("order")
    gen = F.posexplode(order["lineItems"]).alias("_lpos", "_line") if with_position else F.explode(order["lineItems"]).alias("_line")
    return (
        good.select("partition", "offset", order["sellerId"].alias("SELLER_ID"), order["id"].alias("ORDER_ID"), gen)
        .where(F.col("_line").isNotNull())
    )


def distinct_sublines(good: DataFrame) -> DataFrame:
    """How often each distinct (seller, order, line, whole subline) occurs."""
    subs = (
        _lines(good)
        .select("SELLER_ID", "ORDER_ID", F.col("_line.lineNo").alias("ORDER_LINE_ID"), F.explode("_line.sublineItems").alias("_sub"))
        .where(F.col("_sub").isNotNull())
        .select(
            "SELLER_ID",
            "ORDER_ID",
            "ORDER_LINE_ID",
            F.col("_sub.sublineNo").alias("ORDER_SUB_LINE_ID"),
            F.col("_sub.quantity").alias("STATUS_QTY"),
            F.col("_sub.statusRank").alias("STATUS_RANK"),
            F.col("_sub.statusDate").alias("STATUS_DATE"),
            F.col("_sub.sendBackorderNotification").alias("BACKORDER_NOTICE"),
        )
    )
    return distinct_children(subs, subs.columns)


def line_subline_sum(good: DataFrame) -> DataFrame:
    """Units ordered per line: distinct-subline sum, else the line's quantity."""
    qty = F.coalesce(child_sum_in_array(F.col("_line.sublineItems"), "quantity"), F.col("_line.quantity"))
    return (
        _lines(good)
        .select("SELLER_ID", "ORDER_ID", F.col("_line.lineNo").alias("ORDER_LINE_ID"), qty.cast("long").alias("ORDERED_QTY"))
        .distinct()
    )


def line_quantity_mismatch(good: DataFrame) -> DataFrame:
    """Lines whose stated quantity differs from the total of their distinct sublines."""
    lines = _lines(good).where(F.exists(F.col("_line.sublineItems"), lambda s: s["quantity"].isNotNull()))
    out = lines.select(
        "SELLER_ID",
        "ORDER_ID",
        F.col("_line.lineNo").alias("ORDER_LINE_ID"),
        F.col("_line.quantity").cast("long").alias("LINE_QTY"),
        child_sum_in_array(F.col("_line.sublineItems"), "quantity").cast("long").alias("SUBLINE_QTY"),
    )
    return out.where(F.col("LINE_QTY").isNull() | (F.col("LINE_QTY") != F.col("SUBLINE_QTY"))).distinct()


LINE_IDENTITY = ("partition", "offset", "_lpos")
TOTAL_COLUMNS = ("SELLER_ID", "ORDER_ID", "ORDER_LINE_ID", "ORDER_SUB_LINE_ID", "STATUS_QTY", "LINE_QTY")


def line_detail(good: DataFrame) -> DataFrame:
    """One row per good record, non-NULL line and distinct subline element of it
    (a line without sublines keeps one row with NULL subline fields)."""
    return _lines(good, with_position=True).select(
        *LINE_IDENTITY,
        "SELLER_ID",
        "ORDER_ID",
        F.col("_line.lineNo").alias("ORDER_LINE_ID"),
        F.explode_outer(F.array_distinct(F.col("_line.sublineItems"))).alias("_sub"),
    ).select(
        *LINE_IDENTITY,
        "SELLER_ID",
        "ORDER_ID",
        "ORDER_LINE_ID",
        F.col("_sub.sublineNo").alias("ORDER_SUB_LINE_ID"),
        F.col("_sub.quantity").alias("STATUS_QTY"),
    )


def line_totals(good: DataFrame, method: str = "join") -> DataFrame:
    """Each line's subline quantity total on every subline row.

    ``join`` aggregates per line and joins back; ``broadcast`` does the same
    with the totals sent to every task when their size allows; ``window``
    sums over each line's own rows.  All three give the same rows.
    """
    detail = line_detail(good)
    keys = list(LINE_IDENTITY)
    if method == "window":
        out = partition_total(detail, keys, "STATUS_QTY", "LINE_QTY")
    else:
        # Written once, so that totals and detail do not each parse the documents.
        detail = materialize(detail, "line-detail")
        totals = child_sum(detail, keys, "STATUS_QTY", "LINE_QTY")
        out = join_rollup_broadcast(detail, totals, keys) if method == "broadcast" else join_rollup(detail, totals, keys)
    return out.select(*TOTAL_COLUMNS).distinct()


def promotion_attributes_by_position(good: DataFrame) -> DataFrame:
    """Promotion attributes read by position (0: promoCode, 1: promoDescription,
    2: promoId) over real lines, charges and discounts; distinct rows."""
    charges = (
        _lines(good)
        .select("SELLER_ID", "ORDER_ID", F.col("_line.lineNo").alias("ORDER_LINE_ID"), F.explode("_line.charges").alias("_charge"))
        .where(F.col("_charge").isNotNull())
    )
    discounts = charges.select(
        "SELLER_ID", "ORDER_ID", "ORDER_LINE_ID", F.col("_charge.id").alias("ORDER_CHARGE_ID"), F.explode("_charge.discounts").alias("_disc")
    ).where(F.col("_disc").isNotNull())
    bag = F.col("_disc.customAttributes")
    return discounts.select(
        "SELLER_ID",
        "ORDER_ID",
        "ORDER_LINE_ID",
        "ORDER_CHARGE_ID",
        F.col("_disc.id").alias("ORDER_DISCOUNT_ID"),
        attribute_at(bag, 0, "promoCode").alias("PROMOTION_ID"),
        attribute_at(bag, 1, "promoDescription").alias("PROMOTION_DESCRIPTION"),
        attribute_at(bag, 2, "promoId").alias("PROMOTION_CODE"),
    ).distinct()


def round_tax_percentage(good: DataFrame) -> DataFrame:
    """Per distinct tax rate (NULL included): the rate rounded to two places and its tax count."""
    charges = _lines(good).select(F.explode("_line.charges").alias("_charge")).where(F.col("_charge").isNotNull())
    taxes = charges.select(F.explode("_charge.taxes").alias("_tax"))
    rate = as_rate(F.col("_tax.taxPercentage"))
    return (
        taxes.groupBy(rate.alias("TAX_PERCENTAGE"))
        .agg(F.count(F.lit(1)).alias("TAX_ROWS"))
        .select("TAX_PERCENTAGE", round_measure(F.col("TAX_PERCENTAGE"), 2).alias("TAX_PERCENTAGE_2"), "TAX_ROWS")
    )
