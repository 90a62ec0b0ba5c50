"""The order document schema.

Documents are parsed against one explicit schema rather than one inferred
from a sample, so that a field missing from a sample is not lost and a field
always has the same type.  The schema is also the kind check of the parse:
numeric fields only accept JSON numbers, boolean fields only ``true`` and
``false``, objects and arrays only their own kind, while text fields accept
any scalar (a number or boolean arrives as its JSON text).

Money and rates are parsed as doubles, because Spark's decimal reader also
accepts quoted numbers and would hide a wrong kind; each such field carries a
``kind`` entry in its metadata (``money`` or ``rate``) and the table builders
cast it to ``decimal(17,2)`` or ``decimal(17,6)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = "money"
RATE = "rate"
#: An array whose elements may be of any kind; they are kept as JSON text.
ANY = "any"

MONEY_TYPE = T.DecimalType(17, 2)
RATE_TYPE = T.DecimalType(17, 6)


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _long(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.LongType()) for n in names]


def _bool(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.BooleanType()) for n in names]


def _money(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType(), metadata={"kind": MONEY}) for n in names]


def _rate(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType(), metadata={"kind": RATE}) for n in names]


def _struct(*groups: list[T.StructField]) -> T.StructType:
    return T.StructType([f for g in groups for f in g])


def _array(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element, containsNull=True)


ATTRIBUTE = _struct(_text("name", "value"))
ATTRIBUTES = _array(ATTRIBUTE)

TOTAL = _struct(
    _money("totalTaxAmount", "totalPromotionChargeAmount", "totalAdjustmentChargeAmount", "netChargeAmount")
)

DETAIL = _struct(
    _money("amount", "perUnit", "perLine"),
    _bool("shippingCharge"),
    _money("originalChargeAmount"),
)

TAX = _struct(
    _text(
        "taxName",
        "category",
        "reference1",
        "impositionType",
        "impositionValue",
        "jurisdiction",
        "jurisdictionId",
        "jurisdictionLevel",
        "situs",
    ),
    _rate("taxPercentage"),
    _money("amount", "invoicedTax", "originalTax"),
    _bool("isTaxableFlag"),
)

DISCOUNT = _struct(
    _text("id", "category", "name"),
    [T.StructField("detail", DETAIL), T.StructField("customAttributes", ATTRIBUTES)],
    _bool("isBillable", "isDiscount"),
)

CHARGE = _struct(
    _text("id", "category", "name", "taxClass"),
    [
        T.StructField("detail", DETAIL),
        T.StructField("total", TOTAL),
        T.StructField("customAttributes", ATTRIBUTES),
        T.StructField("taxes", _array(TAX)),
        T.StructField("discounts", _array(DISCOUNT)),
    ],
    _bool("isBillable", "isDiscount", "isTaxableFlag"),
)

SUBLINE = _struct(
    _text("sublineNo", "statusDate"),
    _long("quantity", "statusRank"),
    _bool("sendBackorderNotification"),
)

ITEM_DETAIL = _struct(
    _text("itemId", "itemDesc", "lineType", "productClass", "uom", "unitOfMeasure", "upcCode", "gii")
)

ORDER_DATE = _struct(_text("type", "expected"))

LINE = _struct(
    _text(
        "lineNo",
        "shippingAddressRefId",
        "fulfillmentMethod",
        "carrier",
        "service",
        "color",
        "colorCode",
        "size",
        "sizeCode",
        "shipGroupId",
        "shippingChargeType",
        "shippingMethodName",
        "shippingMethodDisplayName",
    ),
    # The four text flags of a line: producers send them as text or as JSON booleans.
    _text("isAssociateDelivery", "isCurbsidePickup", "isShipFromEqualToShipTo", "isPresell"),
    _bool("isGiftWrapItem", "isHiddenGift", "isShipAlone", "isCompanion", "isRushOrder", "isTipLine", "isReturnComplete"),
    _long("quantity", "totalQuantity", "originalTotalQuantity", "sublineIdSeq"),
    _money("unitPrice"),
    [
        T.StructField("itemDetail", ITEM_DETAIL),
        T.StructField("lineTotal", TOTAL),
        T.StructField("sublineItems", _array(SUBLINE)),
        T.StructField("charges", _array(CHARGE)),
        T.StructField("customAttributes", ATTRIBUTES),
        T.StructField("orderDates", _array(ORDER_DATE)),
    ],
)

ADDRESS = _struct(
    _text(
        "addressId",
        "addressType",
        "addressLine1",
        "firstName",
        "lastName",
        "email",
        "phone",
        "city",
        "stateOrProvinceCode",
        "countryCode",
        "zipCode",
    ),
    _bool("pobox"),
)

PAYMENT = _struct(
    _text(
        "code",
        "tenderType",
        "brand",
        "name",
        "processorId",
        "chargeType",
        "legacyPaymentType",
        "creditCardNumber",
        "payPalNumber",
        "storedValueCardNumber",
        "displayCreditCardNumber",
        "expiryDate",
        "paymentRequestId",
    ),
    _money(
        "amount",
        "maxChargeLimit",
        "requestedAuthAmount",
        "requestedChargeAmount",
        "totalAuthorizedAmount",
        "totalCharged",
        "totalRefundedAmount",
        "totalAltRefundedAmount",
    ),
    _bool("isTokenized", "isSuspendAnyMoreCharge"),
    [T.StructField("customAttributes", ATTRIBUTES)],
)

RELATED_LINE = _struct(_text("lineNo", "originalLineNo"))
RELATED_ORDER = _struct(
    _text("id", "type", "customerOrderId"),
    [T.StructField("relatedLines", _array(RELATED_LINE))],
)
LINE_RELATIONSHIP = _struct(_text("relationshipType", "parentLineId", "childLineId"))
ORDER_CHARGE = _struct(_text("id", "category"), [T.StructField("customAttributes", ATTRIBUTES)])

ORDER = _struct(
    _text(
        "sellerId",
        "id",
        "type",
        "customerOrderId",
        "zoneId",
        "entryType",
        "locale",
        "orderSourceCode",
        "orderSourceType",
        "orderHistoryUrl",
        "billingAddressRefId",
        "orderTimestamp",
        "createTimestamp",
        "updateTimestamp",
        "hfrNumber",
        "raNumber",
        "externalOrderId",
        "externalOrderId2",
        "internalOrderId",
        "orderPurpose",
        "exchangeType",
        "returnOrderType",
        "dashboardRepId",
        "shipmentTrackingNumber",
    ),
    _long("releaseGroupIdSeq"),
    _bool("orderClosed", "isOrderTaxPresent", "archivedOrder", "isVATInclusive", "checkInventory"),
    [
        T.StructField("priceInfo", _struct(_text("currency"))),
        T.StructField("orderTotal", _struct(_money("total", "tax", "promotionCharge", "adjustmentCharge"))),
        T.StructField(
            "customerInfo",
            _struct(_text("customerId", "customerName", "firstName", "lastName", "email", "phone")),
        ),
        T.StructField("lineItems", _array(LINE)),
        T.StructField("addresses", _array(ADDRESS)),
        T.StructField("paymentMethods", _array(PAYMENT)),
        T.StructField("customAttributes", ATTRIBUTES),
        # Only the kind of fraud details is checked; their elements are kept as JSON text.
        T.StructField("fraudDetails", _array(T.StringType()), metadata={"kind": ANY}),
        T.StructField("searchableFields", _array(T.StringType())),
        T.StructField("lineItemRelationships", _array(LINE_RELATIONSHIP)),
        T.StructField("relatedOrders", _array(RELATED_ORDER)),
        T.StructField("charges", _array(ORDER_CHARGE)),
    ],
)

ORDER_DOCUMENT = T.StructType(
    [
        T.StructField("topicName", T.StringType()),
        T.StructField("order", ORDER),
        T.StructField("customAttributes", _struct(_text("ORDER_REQUEST_ORIGIN"))),
    ]
)


def field_at(schema: T.StructType, path: str) -> T.StructField | None:
    """The leaf field at a dotted path, stepping through arrays of structs.

    ``order.lineItems.charges.taxes.amount`` names the ``amount`` of every tax
    of every charge of every line.  Returns None when a step is missing.
    """
    current: T.DataType = schema
    found: T.StructField | None = None
    for step in path.split("."):
        while isinstance(current, T.ArrayType):
            current = current.elementType
        if not isinstance(current, T.StructType) or step not in current.fieldNames():
            return None
        found = current[step]
        current = found.dataType
    return found


def known_path(schema: T.StructType, path: str) -> str | None:
    """A dotted path as the schema writes it, whatever the case it comes in; None when a step is missing."""
    current: T.DataType = schema
    steps = []
    for step in path.split("."):
        while isinstance(current, T.ArrayType):
            current = current.elementType
        names = current.fieldNames() if isinstance(current, T.StructType) else []
        same = [n for n in names if n == step] or [n for n in names if n.lower() == step.lower()]
        if not same:
            return None
        steps.append(same[0])
        current = current[same[0]].dataType
    return ".".join(steps)


def array_steps(schema: T.StructType, path: str) -> list[bool]:
    """For each step of a path that exists in the schema, whether it is an array."""
    current: T.DataType = schema
    steps = []
    for step in path.split("."):
        while isinstance(current, T.ArrayType):
            current = current.elementType
        if not isinstance(current, T.StructType) or step not in current.fieldNames():
            raise KeyError(path)
        current = current[step].dataType
        steps.append(isinstance(current, T.ArrayType))
    return steps


def without_paths(schema: T.StructType, paths: list[str]) -> T.StructType:
    """A copy of the schema with the given dotted paths removed.

    Used to read documents as if their producer did not send some fields.
    """

    def drop(dtype: T.DataType, parts: list[str]) -> T.DataType:
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(drop(dtype.elementType, parts), dtype.containsNull)
        if not isinstance(dtype, T.StructType):
            return dtype
        head, rest = parts[0], parts[1:]
        fields = []
        for f in dtype.fields:
            if f.name != head:
                fields.append(f)
            elif rest:
                fields.append(T.StructField(f.name, drop(f.dataType, rest), f.nullable, f.metadata))
        return T.StructType(fields)

    out: T.DataType = schema
    for p in paths:
        out = drop(out, p.split("."))
    assert isinstance(out, T.StructType)
    return out


def keep_paths(schema: T.StructType, paths: list[str]) -> T.StructType:
    """The part of the schema that the given dotted paths reach, in schema order.

    A path keeps every field on its way and the whole of the field it ends
    at; paths the schema lacks are ignored.  Reading Parquet with this as the
    requested schema reads only those leaf columns, while a NULL array
    element stays a NULL element.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for step in path.split("."):
            if node.get(step) is True:
                break
            node = node.setdefault(step, {})
        else:
            parent = tree
            steps = path.split(".")
            for step in steps[:-1]:
                parent = parent[step]
            parent[steps[-1]] = True

    def cut(dtype: T.DataType, node) -> T.DataType | None:
        if node is True:
            return dtype
        if isinstance(dtype, T.ArrayType):
            inner = cut(dtype.elementType, node)
            return None if inner is None else T.ArrayType(inner, dtype.containsNull)
        if not isinstance(dtype, T.StructType):
            return dtype
        fields = []
        for f in dtype.fields:
            if f.name in node:
                sub = cut(f.dataType, node[f.name])
                if sub is not None:
                    fields.append(T.StructField(f.name, sub, f.nullable, f.metadata))
        return T.StructType(fields) if fields else None

    out = cut(schema, tree)
    return out if isinstance(out, T.StructType) else T.StructType([])
