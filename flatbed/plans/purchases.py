"""What becomes of orders over time: payments, statuses, and the returns and exchanges tied to them.

Every function takes good documents (see ``messages.good_documents``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatbed.functions.values import as_money
from flatbed.operators.components import connected
from flatbed.operators.dedup import OFFSET, PARTITION
from flatbed.operators.medians import exact_medians
from flatbed.plans.reports import AMOUNT_TYPE, current_orders
from flatbed.plans.upsert import RANK, UPDATED_AT, latest_per_key, updated_at
from flatbed.session import materialize

HOUR = 3_600_000_000  # microseconds


def paid(payments: Column, *amounts: str) -> Column:
    """Sum of the given amounts over an order's payments; missing ones count as 0."""
    zero = F.lit(0).cast(AMOUNT_TYPE)

    def add(total: Column, payment: Column) -> Column:
        for amount in amounts:
            total = (total + F.coalesce(as_money(payment[amount]), F.lit(0).cast("decimal(17,2)"))).cast(AMOUNT_TYPE)
        return total

    return F.coalesce(F.aggregate(payments, zero, add), zero)


def payment_reconciliation(good: DataFrame) -> DataFrame:
    """What each order's latest version costs, and what was authorised, charged and refunded for it.

    Payments are added inside the document, so nothing else in it multiplies
    them.  UNCHARGED_AMT is negative when too much was charged.
    """
    order = F.col("order")
    payments = F.filter(order["paymentMethods"], lambda p: p.isNotNull())
    current = current_orders(
        good,
        [
            order["type"].alias("ORDER_TYPE"),
            order["priceInfo"]["currency"].alias("CURRENCY"),
            as_money(order["orderTotal"]["total"]).alias("ORDER_TOTAL_AMT"),
            F.coalesce(F.size(payments), F.lit(0)).cast("long").alias("PAYMENTS"),
            paid(payments, "totalAuthorizedAmount").alias("AUTHORIZED_AMT"),
            paid(payments, "totalCharged").alias("CHARGED_AMT"),
            paid(payments, "totalRefundedAmount", "totalAltRefundedAmount").alias("REFUNDED_AMT"),
        ],
    )
    uncharged = F.coalesce(F.col("ORDER_TOTAL_AMT"), F.lit(0).cast("decimal(17,2)")) - F.col("CHARGED_AMT")
    return current.withColumn("UNCHARGED_AMT", uncharged.cast(AMOUNT_TYPE))


def status_changes(good: DataFrame) -> DataFrame:
    """Every change of a subline's status between versions: SELLER_ID, FROM_STATUS, TO_STATUS, and `lasted` in microseconds.

    A status lasts from the version that first shows it to the subline's next
    version that shows another.  Versions are told apart by their update time;
    of several records of one version the highest (partition, offset) counts.
    """
    order = F.col("order")
    sublines = F.flatten(
        F.transform(
            F.filter(order["lineItems"], lambda line: line["lineNo"].isNotNull() & line["sublineItems"].isNotNull()),
            lambda line: F.transform(
                F.filter(line["sublineItems"], lambda s: s["sublineNo"].isNotNull() & s["statusRank"].isNotNull()),
                lambda s: F.struct(line["lineNo"].alias("line"), s["sublineNo"].alias("subline"), s["statusRank"].alias("status")),
            ),
        )
    )
    version = ("SELLER_ID", "ORDER_ID", UPDATED_AT)
    records = good.select(
        order["sellerId"].alias("SELLER_ID"),
        order["id"].alias("ORDER_ID"),
        updated_at(order).alias(UPDATED_AT),
        F.col("partition").alias(PARTITION),
        F.col("offset").alias(OFFSET),
        sublines.alias("sublines"),
    ).where(F.col(UPDATED_AT).isNotNull())
    ranked = records.withColumn(RANK, F.struct(PARTITION, OFFSET))
    shown = latest_per_key(ranked, version).select(*version, F.inline("sublines"))
    shown = shown.groupBy(*version, "line", "subline").agg(F.max("status").alias("TO_STATUS"))
    history = Window.partitionBy("SELLER_ID", "ORDER_ID", "line", "subline").orderBy(UPDATED_AT)
    begun = shown.withColumn("_last", F.lag("TO_STATUS").over(history)).where("_last IS NULL OR _last != TO_STATUS")
    since = F.lag(UPDATED_AT).over(history)
    lasted = F.unix_micros(UPDATED_AT) - F.unix_micros(since)
    changes = begun.select("SELLER_ID", F.col("_last").alias("FROM_STATUS"), "TO_STATUS", lasted.alias("lasted"))
    return changes.where(F.col("FROM_STATUS").isNotNull())


def status_lead_times(good: DataFrame) -> DataFrame:
    """How long sublines stay in one status before they reach the next, for each seller and pair of statuses."""
    group = F.struct("SELLER_ID", "FROM_STATUS", "TO_STATUS").alias("change")
    changes = materialize(status_changes(good).select(group, "lasted"), "status-changes")
    means = changes.groupBy("change").agg(F.count(F.lit(1)).alias("CHANGES"), (F.avg("lasted") / HOUR).alias("AVG_HOURS"))
    medians = exact_medians(changes, "change", "lasted", HOUR)
    return means.join(medians, "change").select("change.*", "CHANGES", "AVG_HOURS", (F.col("median") / HOUR).alias("MEDIAN_HOURS"))


def order_families(good: DataFrame) -> DataFrame:
    """Orders that related orders tie together, directly or through others, sent or only named.

    Links hold both ways, within one seller, and in any version of an order.
    FAMILY_ID is the least order id of the family, by its bytes.
    """
    order = F.col("order")
    node = lambda order_id: F.struct(order["sellerId"].alias("SELLER_ID"), order_id.alias("ORDER_ID"))
    named = F.transform(F.filter(order["relatedOrders"], lambda r: r["id"].isNotNull()), lambda r: node(r["id"]))
    sent = materialize(good.select(node(order["id"]).alias("node"), named.alias("named")).distinct(), "related-orders")
    links = sent.select("node", F.explode("named").alias("other"))
    every = sent.select("node", F.lit(True).alias("sent")).union(links.select("other", F.lit(False)))
    orders = every.groupBy("node").agg(F.max("sent").alias("IS_SENT"))
    tied = orders.join(connected(links.where("node != other")), "node", "left")
    tied = materialize(tied.withColumn("part", F.coalesce("part", "node")), "families")
    families = tied.groupBy("part").agg(F.min("node.ORDER_ID").alias("FAMILY_ID"), F.count(F.lit(1)).alias("FAMILY_ORDERS"))
    return tied.join(families, "part").select("node.*", "FAMILY_ID", "FAMILY_ORDERS", "IS_SENT")
