"""The eleven order staging tables.

Each table is declared by the arrays its grain names (exploded parents first)
and its derived columns.  ``build_table`` then selects the mapped columns,
the lineage id and the derived columns, in that order, and removes duplicate
rows.  Nothing here needs a join: totals are taken inside the arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.functions.attributes import attribute_by_name
from flatbed.functions.keys import composite_key, lenient_key, lineage_id
from flatbed.functions.values import as_money, pick_by_code, staging_value, truncate_text
from flatbed.operators.dedup import OFFSET, PARTITION, dedup_rows
from flatbed.operators.flatten import Explode, crosses_unexploded_array, explode_arrays, resolve
from flatbed.plans.mapping import MappedColumn
from flatbed.sources.schema import ORDER_DOCUMENT, field_at

LINEAGE = "DW_SOURCE_ID"


class Paths:
    """Resolves document paths in the context of a table's exploded arrays.

    A path that the reading schema lacks gives a NULL of the type the full
    order schema declares for it.
    """

    def __init__(self, exploded: dict[str, str], schema: T.StructType, full: T.StructType = ORDER_DOCUMENT):
        self.exploded = exploded
        self.schema = schema
        self.full = full
        self.used: set[str] = set()

    def has(self, path: str) -> bool:
        return field_at(self.schema, path) is not None

    def __call__(self, path: str) -> Column:
        self.used.add(path)
        if self.has(path):
            return resolve(path, self.exploded)
        f = field_at(self.full, path)
        dtype = f.dataType if f is not None else T.StringType()
        return F.lit(None).cast(dtype)

    def first_available(self, *paths: str) -> Column:
        """The first non-NULL value among the paths, decided row by row."""
        cols = [self(p) for p in paths]
        return F.coalesce(*cols) if len(cols) > 1 else cols[0]


Derive = Callable[[Paths], list[tuple[str, Column]]]


@dataclass(frozen=True)
class TableSpec:
    """A staging table: its grain, derived columns and required paths.

    ``replaced`` names mapped columns whose derived form wins.  ``own`` is the
    alias of the element whose absence makes a row a placeholder, used when
    placeholders are switched off.  ``required`` lists the paths the grain and
    keys need; a table is skipped when the reading schema lacks one.
    """

    name: str
    arrays: tuple[Explode, ...] = ()
    derive: Derive = lambda p: []
    replaced: frozenset[str] = frozenset()
    own: str | None = None
    required: tuple[str, ...] = ()
    extra: tuple[str, ...] = field(default=())


LINE = Explode("order.lineItems", "_line")
SUBLINE = Explode("order.lineItems.sublineItems", "_sub")
CHARGE = Explode("order.lineItems.charges", "_charge")
DISCOUNT = Explode("order.lineItems.charges.discounts", "_disc")
TAX = Explode("order.lineItems.charges.taxes", "_tax")


def ordered_quantity(p: Paths) -> Column:
    """Units ordered on a line: the sum of ``quantity`` over the line's distinct
    sublines (equal elements count once, NULL quantities ignored), else the
    line's own quantity.  NULL on a placeholder line."""
    sublines = F.array_distinct(p("order.lineItems.sublineItems"))
    total = F.aggregate(
        sublines,
        F.lit(None).cast("long"),
        lambda acc, s: F.coalesce(acc + s["quantity"], acc, s["quantity"]),
    )
    return F.coalesce(total, p("order.lineItems.quantity")).cast("long")


def charge_level_key(p: Paths) -> Column:
    """key(order id, line number, subline number, charge id, discount id)."""
    return composite_key(
        p("order.id"),
        p("order.lineItems.lineNo"),
        p("order.lineItems.sublineItems.sublineNo"),
        p("order.lineItems.charges.id"),
        p("order.lineItems.charges.discounts.id"),
    )


def payment_account(p: Paths) -> Column:
    """The account number picked by the exact payment code."""
    return pick_by_code(
        p("order.paymentMethods.code"),
        {
            "CREDIT_CARD": p("order.paymentMethods.creditCardNumber"),
            "PAYPAL": p("order.paymentMethods.payPalNumber"),
            "STORED_VALUE_CARD": p("order.paymentMethods.storedValueCardNumber"),
        },
    ).cast("string")


def payment_key(p: Paths) -> Column:
    return lenient_key(p("order.id"), p("order.paymentMethods.tenderType"), payment_account(p))


ORDER_HEADER = TableSpec(
    "order_header",
    derive=lambda p: [
        ("ORDER_HEADER_KEY", composite_key(p("order.sellerId"), p("order.id"))),
        ("HFR_NUMBER", p.first_available("order.hfrNumber", "order.raNumber")),
        ("BILL_TO_KEY", p("order.billingAddressRefId")),
    ],
    replaced=frozenset({"HFR_NUMBER"}),
)

ORDER_LINE = TableSpec(
    "order_line",
    arrays=(LINE,),
    derive=lambda p: [
        ("ORDER_LINE_KEY", composite_key(p("order.sellerId"), p("order.id"), p("order.lineItems.lineNo"))),
        ("ORDERED_QTY", ordered_quantity(p)),
        ("SHIP_TO_KEY", p("order.lineItems.shippingAddressRefId")),
    ],
    replaced=frozenset({"ORDER_LINE_KEY"}),
    own="_line",
    required=("order.lineItems",),
)

RELATED_ORDERS = TableSpec(
    "related_orders",
    arrays=(Explode("order.relatedOrders", "_rel"), Explode("order.relatedOrders.relatedLines", "_rline")),
    derive=lambda p: [
        (
            "RELATED_ORDER_KEY",
            composite_key(
                p("order.id"),
                p("order.sellerId"),
                p("order.relatedOrders.id"),
                p("order.relatedOrders.relatedLines.lineNo"),
                p("order.relatedOrders.relatedLines.originalLineNo"),
            ),
        )
    ],
    own="_rline",
    required=("order.relatedOrders", "order.relatedOrders.relatedLines"),
)

ORDER_PAYMENT = TableSpec(
    "order_payment",
    arrays=(Explode("order.paymentMethods", "_pay"),),
    derive=lambda p: [("PAYMENT_ACCT_NO", payment_account(p)), ("PAYMENT_KEY", payment_key(p))],
    own="_pay",
    required=("order.paymentMethods",),
)

ORDER_PROMOTION = TableSpec(
    "order_promotion",
    arrays=(LINE, SUBLINE, CHARGE, DISCOUNT),
    derive=lambda p: [
        ("PROMOTION_KEY", charge_level_key(p)),
        ("PROMOTION_ID", attribute_by_name(p("order.lineItems.charges.discounts.customAttributes"), "promoCode")),
        (
            "PROMOTION_DESCRIPTION",
            attribute_by_name(p("order.lineItems.charges.discounts.customAttributes"), "promoDescription"),
        ),
        ("PROMOTION_CODE", attribute_by_name(p("order.lineItems.charges.discounts.customAttributes"), "promoId")),
    ],
    own="_disc",
    required=(LINE.path, SUBLINE.path, CHARGE.path, DISCOUNT.path),
)

ORDER_TAX_BREAKUP = TableSpec(
    "order_tax_breakup",
    arrays=(LINE, SUBLINE, CHARGE, TAX, DISCOUNT),
    derive=lambda p: [("TAX_BREAKUP_KEY", charge_level_key(p))],
    own="_tax",
    required=(LINE.path, SUBLINE.path, CHARGE.path, TAX.path, DISCOUNT.path),
)

ORDER_LINE_RELATIONSHIP = TableSpec(
    "order_line_relationship",
    arrays=(Explode("order.lineItemRelationships", "_lrel"),),
    derive=lambda p: [
        (
            "RELATED_ORDER_KEY",
            composite_key(
                p("order.sellerId"),
                p("order.id"),
                p("order.lineItemRelationships.relationshipType"),
                p("order.lineItemRelationships.parentLineId"),
                p("order.lineItemRelationships.childLineId"),
            ),
        )
    ],
    own="_lrel",
    required=("order.lineItemRelationships",),
)

ORDER_CUSTOMER_INFO = TableSpec(
    "order_customer_info",
    arrays=(Explode("order.addresses", "_addr"),),
    own="_addr",
    required=("order.addresses",),
)

ORDER_LINE_CHARGES = TableSpec(
    "order_line_charges",
    arrays=(LINE, SUBLINE, CHARGE, DISCOUNT),
    derive=lambda p: [
        ("LINE_CHARGES_KEY", charge_level_key(p)),
        ("REFERENCE", attribute_by_name(p("order.lineItems.charges.customAttributes"), "Reference")),
        (
            "ORIGINAL_CHARGE_AMT",
            as_money(
                p.first_available(
                    "order.lineItems.charges.detail.originalChargeAmount", "order.lineItems.charges.detail.amount"
                )
            ),
        ),
    ],
    own="_charge",
    required=(LINE.path, SUBLINE.path, CHARGE.path, DISCOUNT.path),
)

ORDER_LINE_STATUS = TableSpec(
    "order_line_status",
    arrays=(LINE, SUBLINE),
    derive=lambda p: [
        (
            "ORDER_LINE_STATUS_KEY",
            composite_key(p("order.sellerId"), p("order.id"), p("order.lineItems.sublineItems.sublineNo")),
        )
    ],
    own="_sub",
    required=(LINE.path, SUBLINE.path),
)

ORDER_REFERENCES = TableSpec(
    "order_references",
    required=("order.customAttributes",),
)

TABLES: tuple[TableSpec, ...] = (
    ORDER_HEADER,
    ORDER_LINE,
    RELATED_ORDERS,
    ORDER_PAYMENT,
    ORDER_PROMOTION,
    ORDER_REFERENCES,
    ORDER_TAX_BREAKUP,
    ORDER_LINE_RELATIONSHIP,
    ORDER_CUSTOMER_INFO,
    ORDER_LINE_CHARGES,
    ORDER_LINE_STATUS,
)

TABLE_NAMES = tuple(t.name for t in TABLES)
SPECS = {t.name: t for t in TABLES}


def mapped_table(name: str, columns: Sequence[MappedColumn], schema: T.StructType = ORDER_DOCUMENT) -> TableSpec:
    """A further table whose grain follows from its mapping alone.

    Every array that a mapped path lies under is exploded, parents first, and
    keeps a row with NULLs where it is missing or empty.  Arrays beside each
    other multiply.
    """
    arrays: dict[str, Explode] = {}
    for column in columns:
        steps = column.json_path.split(".")
        for k in range(1, len(steps)):
            path = ".".join(steps[:k])
            f = field_at(schema, path)
            if f is not None and isinstance(f.dataType, T.ArrayType):
                arrays.setdefault(path, Explode(path, "_" + path.replace(".", "_")))
    return TableSpec(name, tuple(arrays.values()))


def missing_paths(spec: TableSpec, schema: T.StructType) -> list[str]:
    """Paths a table's grain or key needs that the reading schema lacks."""
    return [p for p in spec.required if field_at(schema, p) is None]


def mapped_columns(
    p: Paths,
    columns: Sequence[MappedColumn],
    spec: TableSpec,
    missing: str = "null",
    truncate: bool = False,
) -> list[Column]:
    """The mapped columns of a table, converted to their staging types.

    ``missing`` says what to do with a column whose path the reading schema
    lacks: ``null`` keeps a typed NULL, ``drop`` leaves the column out,
    ``error`` raises.  With ``truncate`` on, text columns with a declared
    width keep their first ``width`` characters.
    """
    out = []
    for c in columns:
        if c.name in spec.replaced:
            continue
        if crosses_unexploded_array(p.full, c.json_path, p.exploded):
            raise ValueError(f"{spec.name}.{c.name}: {c.json_path} lies under an array the table does not explode")
        present = p.has(c.json_path)
        if not present and missing == "drop":
            continue
        if not present and missing == "error":
            raise ValueError(f"{spec.name}.{c.name}: {c.json_path} is not in the document schema")
        leaf = field_at(p.full, c.json_path)
        value, dtype = staging_value(p(c.json_path), leaf, c.integer)
        if truncate and c.width and isinstance(dtype, T.StringType):
            value = truncate_text(value, c.width)
        out.append(value.alias(c.name))
    return out


@lru_cache(maxsize=1_000)
def table_columns(
    spec: TableSpec, columns: tuple[MappedColumn, ...], exploded: tuple[tuple[str, str], ...], schema: T.StructType, missing: str, truncate: bool
) -> tuple[list[Column], list[Column]]:
    """The mapped and the derived columns of a table.

    They name fields and hold no data, so every load can use them.  Making them
    anew would cost a stream of small batches about as much as loading the batches.
    """
    p = Paths(dict(exploded), schema)
    return mapped_columns(p, columns, spec, missing, truncate), [c.alias(n) for n, c in spec.derive(p)]


def build_table(
    good: DataFrame,
    spec: TableSpec,
    columns: Sequence[MappedColumn],
    batch_time: Column,
    schema: T.StructType = ORDER_DOCUMENT,
    missing: str = "null",
    truncate: bool = False,
    keep_empty: bool = True,
    dedup: bool = True,
) -> DataFrame:
    """One staging table from good documents (see ``messages.good_documents``).

    ``batch_time`` is the time written into the lineage id.  With
    ``keep_empty=False`` a row is dropped when the table's own element is NULL;
    arrays read only for a key stay outer.
    """
    if spec.name == ORDER_REFERENCES.name:
        return build_references(good, columns, batch_time, schema=schema, missing=missing, truncate=truncate, dedup=dedup)
    arrays = [a for a in spec.arrays if field_at(schema, a.path) is not None]
    flat, exploded = explode_arrays(good, arrays)
    if not keep_empty and spec.own is not None:
        flat = flat.where(F.col(spec.own).isNotNull())
    mapped, derived = table_columns(spec, tuple(columns), tuple(exploded.items()), schema, missing, truncate)
    row = flat.select(
        *mapped,
        lineage_id(F.col("topicName"), batch_time, F.col("partition"), F.col("offset")).alias(LINEAGE),
        *derived,
        F.col("partition").alias(PARTITION),
        F.col("offset").alias(OFFSET),
    )
    return dedup_rows(row) if dedup else row.drop(PARTITION, OFFSET)


Scope = tuple[str, tuple[Explode, ...], str, Callable[[Paths], Column]]


def reference_scopes() -> list[Scope]:
    """The five attribute scopes of order_references: (tag, arrays, bag path, key)."""
    return [
        ("ORDER", (), "order.customAttributes", lambda p: composite_key(p("order.sellerId"), p("order.id"))),
        (
            "CHARGES",
            (Explode("order.charges", "_ocharge", outer=False),),
            "order.charges.customAttributes",
            lambda p: composite_key(p("order.id")),
        ),
        (
            "LINE",
            (Explode("order.lineItems", "_line", outer=False),),
            "order.lineItems.customAttributes",
            lambda p: composite_key(p("order.sellerId"), p("order.id"), p("order.lineItems.lineNo")),
        ),
        (
            "LINE_CHARGES",
            (
                Explode("order.lineItems", "_line", outer=False),
                SUBLINE,
                Explode("order.lineItems.charges", "_charge", outer=False),
                DISCOUNT,
            ),
            "order.lineItems.charges.customAttributes",
            charge_level_key,
        ),
        (
            "PAYMENT",
            (Explode("order.paymentMethods", "_pay", outer=False),),
            "order.paymentMethods.customAttributes",
            payment_key,
        ),
    ]


def scope_entries(scope: str, arrays: tuple[Explode, ...], bag: str, key: Callable[[Paths], Column], schema: T.StructType) -> Column:
    """One record's attributes of one scope: an array of (REFERENCE_KEY, REFERENCE_TYPE, attribute).

    The scope's arrays are walked with higher-order functions instead of
    explodes, with the same rules: an outer array that is missing or empty
    counts as one NULL element, an inner one contributes nothing; NULL
    attributes and missing lists give no entry.
    """

    # Empty and placeholder arrays are left untyped and take the type of the
    # input they stand in for, which may be a pruned read of the document.
    def walk(level: int, bound: dict[str, Column]) -> Column:
        p = Paths(bound, schema)
        if level == len(arrays):
            attrs = F.filter(p(bag), lambda a: a.isNotNull())
            entry_key = key(p)
            entries = F.transform(
                attrs, lambda a: F.struct(entry_key.alias("REFERENCE_KEY"), F.lit(scope).alias("REFERENCE_TYPE"), a.alias("attr"))
            )
            return F.coalesce(entries, F.array())
        step = arrays[level]
        source = p(step.path)
        if step.outer:
            source = F.when(F.size(source) > 0, source).otherwise(F.array(F.lit(None)))
        return F.coalesce(F.flatten(F.transform(source, lambda x: walk(level + 1, {**bound, step.path: x}))), F.array())

    return walk(0, {})


@lru_cache(maxsize=100)
def all_scope_entries(schema: T.StructType) -> Column:
    """One record's attributes of all scopes that the schema can read; kept like ``table_columns``."""
    readable = [
        (scope, arrays, bag, key)
        for scope, arrays, bag, key in reference_scopes()
        if field_at(schema, bag) is not None and all(field_at(schema, a.path) is not None for a in arrays)
    ]
    if not readable:
        raise ValueError("no attribute scope is readable with this schema")
    return F.concat(*[scope_entries(scope, arrays, bag, key, schema) for scope, arrays, bag, key in readable])


def build_references(
    good: DataFrame,
    columns: Sequence[MappedColumn],
    batch_time: Column,
    schema: T.StructType = ORDER_DOCUMENT,
    missing: str = "null",
    truncate: bool = False,
    dedup: bool = True,
) -> DataFrame:
    """Every name/value attribute of five scopes, tagged with scope and key.

    ORDER: the order's attributes, key(seller, id).  CHARGES: order-level
    charges, key = id.  LINE: each line's, key(seller, id, lineNo).
    LINE_CHARGES: each line charge's, repeated per subline of the line and
    discount of the charge, with the charge-level key.  PAYMENT: each payment
    method's, with the payment key.  A missing, NULL or empty list gives no row.

    All five scopes of a record are gathered into one array and exploded
    once, so the input is read (and, for text input, parsed) once rather
    than once per scope.
    """
    mapped, _ = table_columns(ORDER_REFERENCES, tuple(columns), (), schema, missing, truncate)
    rows = good.select(
        *mapped,
        lineage_id(F.col("topicName"), batch_time, F.col("partition"), F.col("offset")).alias(LINEAGE),
        F.explode(all_scope_entries(schema)).alias("_entry"),
        F.col("partition").alias(PARTITION),
        F.col("offset").alias(OFFSET),
    )
    kept = [c for c in rows.columns if c not in ("_entry", PARTITION, OFFSET)]
    out = rows.select(
        *kept,
        F.col("_entry")["REFERENCE_KEY"].alias("REFERENCE_KEY"),
        F.col("_entry")["REFERENCE_TYPE"].alias("REFERENCE_TYPE"),
        F.col("_entry")["attr"]["name"].alias("ATTRIB_NAME"),
        F.col("_entry")["attr"]["value"].alias("ATTRIB_VALUE"),
        PARTITION,
        OFFSET,
    )
    return dedup_rows(out) if dedup else out.drop(PARTITION, OFFSET)


def build_tables(
    good: DataFrame,
    mapping: dict[str, tuple[MappedColumn, ...]],
    batch_time: Column,
    schema: T.StructType = ORDER_DOCUMENT,
    tables: Sequence[str] = TABLE_NAMES,
    **options,
) -> dict[str, DataFrame]:
    """All requested tables whose required paths the schema has, in table order."""
    out = {}
    for name in tables:
        spec = SPECS[name]
        if missing_paths(spec, schema):
            continue
        out[name] = build_table(good, spec, mapping.get(name, ()), batch_time, schema=schema, **options)
    return out


def read_paths(spec: TableSpec, columns: Sequence[MappedColumn], schema: T.StructType = ORDER_DOCUMENT) -> list[str]:
    """Every document path a table reads: its arrays, mapped columns and derived columns.

    Found by building the table's column expressions once without data, so
    the list follows the specification and the mapping exactly.
    """
    groups: list[tuple[tuple[Explode, ...], list[str], Callable[[Paths], object]]]
    if spec.name == ORDER_REFERENCES.name:
        groups = [(arrays, [bag], key) for _, arrays, bag, key in reference_scopes()]
    else:
        groups = [(spec.arrays, [], lambda p: spec.derive(p))]
    used: set[str] = {"order.id"}
    for arrays, extra, derive in groups:
        p = Paths({a.path: a.alias for a in arrays}, schema)
        mapped_columns(p, columns, spec)
        derive(p)
        used |= p.used | set(extra)
        for a in arrays:
            # An exploded array needs only the fields read below it; one read
            # for nothing but its rows is kept whole.
            if not any(u == a.path or u.startswith(a.path + ".") for u in used):
                used.add(a.path)
    return sorted(used)
