"""A plain-Python statement of the staging rules, used as the expected side of tests.

It reads records one by one with the standard ``json`` module and builds
every table row by row, so it shares no flattening code with the Spark jobs.
Money is read as exact decimals.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import types as T

from flatbed.sources.schema import MONEY, RATE, ORDER_DOCUMENT

BATCH_TIME = "2026-04-01 00:00:00"
CENT = Decimal("0.01")
MICRO = Decimal("0.000001")


# Arrays whose elements may be of any kind: only the array itself is checked.
ANY_ELEMENTS = ("fraudDetails",)


def _kind_ok(value, dtype: T.DataType) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return False
        for f in dtype.fields:
            v = value.get(f.name)
            if f.name in ANY_ELEMENTS:
                if v is not None and not isinstance(v, list):
                    return False
            elif not _kind_ok(v, f.dataType):
                return False
        return True
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return False
        return all(_kind_ok(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, Decimal)) and not isinstance(value, bool)
    return not isinstance(value, (dict, list))


def classify(value: bytes | None) -> tuple[str | None, str | None, dict | None, str | None]:
    """(reason, order id, document, text) of one record, by the dead-letter rules."""
    if value is None:
        return "EMPTY", None, None, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "MALFORMED", None, None, None
    if text.strip(" \t\r\n\f\v") == "":
        return "EMPTY", None, None, text
    try:
        doc = json.loads(text, parse_float=Decimal)
    except ValueError:
        return "MALFORMED", None, None, text
    if not isinstance(doc, dict):
        return "MALFORMED", None, None, text
    order = doc.get("order")
    oid = order.get("id") if isinstance(order, dict) else None
    oid = oid if isinstance(oid, str) else None
    if not _kind_ok(doc, ORDER_DOCUMENT):
        return "MALFORMED", oid, None, text
    if not isinstance(order, dict) or oid is None or len(oid) < 1:
        return "NO_ORDER_ID", oid, None, text
    return None, oid, doc, text


def records(table) -> list[dict]:
    """Rows of an ``order_messages`` Arrow table as dicts with parse results."""
    out = []
    for r in table.to_pylist():
        reason, oid, doc, text = classify(r["value"])
        out.append(dict(partition=r["partition"], offset=r["offset"], reason=reason, order_id=oid, doc=doc, text=text, raw=r["value"]))
    return out


def good(recs: list[dict]) -> list[dict]:
    return [r for r in recs if r["reason"] is None]


def key(*parts) -> str | None:
    if any(p is None for p in parts):
        return None
    return "-".join(str(p) for p in parts)


def lenient(*parts) -> str:
    return "-".join("" if p is None else str(p) for p in parts)


def get(obj, path: str):
    cur = obj
    for step in path.split("."):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(step)
    return cur


def elements(arr) -> list:
    """Explode-outer semantics: a missing, NULL or empty array gives one NULL element."""
    if not isinstance(arr, list) or not arr:
        return [None]
    return list(arr)


def inner(arr) -> list:
    return [x for x in arr] if isinstance(arr, list) else []


def json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def integer_rule(v) -> int | None:
    if v is True or v == "true":
        return 1
    if v is False or v == "false":
        return 0
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def money(v) -> Decimal | None:
    return None if v is None else Decimal(v).quantize(CENT, rounding=ROUND_HALF_UP)


def rate(v) -> Decimal | None:
    return None if v is None else Decimal(v).quantize(MICRO, rounding=ROUND_HALF_UP)


def _leaf(path: str) -> T.StructField | None:
    from flatbed.sources.schema import field_at

    return field_at(ORDER_DOCUMENT, path)


def convert(value, path: str, integer: bool):
    if integer:
        return integer_rule(value)
    f = _leaf(path)
    kind = f.metadata.get("kind") if f is not None else None
    if kind == MONEY:
        return money(value)
    if kind == RATE:
        return rate(value)
    return json_text(value)


def mapped(ctx: dict, columns, replaced=()) -> list:
    """Mapped column values; ``ctx`` maps exploded array paths to their elements."""
    out = []
    for c in columns:
        if c.name in replaced:
            continue
        path = c.json_path
        base, rest = ctx["order_doc"], path
        for arr in sorted(ctx, key=len, reverse=True):
            if arr != "order_doc" and path.startswith(arr + "."):
                base, rest = ctx[arr], path[len(arr) + 1 :]
                break
        out.append(convert(get(base, rest), path, c.integer))
    return out


def dedup(rows: list[tuple], positions: list[tuple], lineage_at: int) -> list[tuple]:
    """Rows equal in all columns but the lineage appear once, with the lowest position's lineage."""
    best: dict[tuple, tuple] = {}
    for row, pos in zip(rows, positions):
        k = row[:lineage_at] + row[lineage_at + 1 :]
        if k not in best or pos < best[k][0]:
            best[k] = (pos, row[lineage_at])
    return [k[:lineage_at] + (lin,) + k[lineage_at:] for k, (_, lin) in best.items()]


def attr(bag, name: str):
    for a in inner(bag):
        if isinstance(a, dict) and a.get("name") == name:
            return a.get("value")
    return None


def distinct_sum(sublines) -> int | None:
    seen, total = [], None
    for s in inner(sublines):
        if s is None or s in seen:
            continue
        seen.append(s)
        q = s.get("quantity")
        if q is not None:
            total = q if total is None else total + q
    return total


def _ctx(r: dict, **arrays) -> dict:
    ctx = {"order_doc": r["doc"]}
    ctx.update(arrays)
    return ctx


def table(name: str, recs: list[dict], columns, keep_empty: bool = True, truncate: bool = False) -> list[tuple]:
    """Expected rows of one staging table (after deduplication)."""
    rows, positions = [], []
    lineage_at = len([c for c in columns if c.name not in {"HFR_NUMBER", "ORDER_LINE_KEY"} or name not in ("order_header", "order_line")])
    for r in good(recs):
        doc = r["doc"]
        o = doc["order"]
        lin = key(doc.get("topicName"), BATCH_TIME, r["partition"], r["offset"])
        pos = (r["partition"], r["offset"])

        def emit(ctx, derived, replaced=()):
            vals = mapped(ctx, columns, replaced)
            if truncate:
                vals = [
                    v[: c.width] if isinstance(v, str) and c.width else v
                    for v, c in zip(vals, [c for c in columns if c.name not in replaced])
                ]
            rows.append(tuple(vals) + (lin,) + tuple(derived))
            positions.append(pos)

        if name == "order_header":
            hfr = o.get("hfrNumber") if o.get("hfrNumber") is not None else o.get("raNumber")
            emit(_ctx(r), [key(o.get("sellerId"), o.get("id")), hfr, o.get("billingAddressRefId")], {"HFR_NUMBER"})
        elif name == "order_line":
            for li in elements(o.get("lineItems")):
                li_ = li or {}
                qty = distinct_sum(li_.get("sublineItems"))
                qty = qty if qty is not None else li_.get("quantity")
                derived = [key(o.get("sellerId"), o.get("id"), li_.get("lineNo")), qty, li_.get("shippingAddressRefId")]
                emit(_ctx(r, **{"order.lineItems": li}), derived, {"ORDER_LINE_KEY"})
        elif name == "related_orders":
            for ro in elements(o.get("relatedOrders")):
                for rl in elements((ro or {}).get("relatedLines")):
                    k = key(o.get("id"), o.get("sellerId"), (ro or {}).get("id"), (rl or {}).get("lineNo"), (rl or {}).get("originalLineNo"))
                    emit(_ctx(r, **{"order.relatedOrders": ro, "order.relatedOrders.relatedLines": rl}), [k])
        elif name == "order_payment":
            for pm in elements(o.get("paymentMethods")):
                p = pm or {}
                code = p.get("code")
                acct = {"CREDIT_CARD": p.get("creditCardNumber"), "PAYPAL": p.get("payPalNumber"), "STORED_VALUE_CARD": p.get("storedValueCardNumber")}.get(code)
                emit(_ctx(r, **{"order.paymentMethods": pm}), [acct, lenient(o.get("id"), p.get("tenderType"), acct)])
        elif name in ("order_promotion", "order_line_charges", "order_tax_breakup"):
            for li in elements(o.get("lineItems")):
                for sub in elements((li or {}).get("sublineItems")):
                    for ch in elements((li or {}).get("charges")):
                        taxes = elements((ch or {}).get("taxes")) if name == "order_tax_breakup" else [None]
                        for tx in taxes:
                            for d in elements((ch or {}).get("discounts")):
                                if not keep_empty and name == "order_tax_breakup" and tx is None:
                                    continue
                                if not keep_empty and name == "order_line_charges" and ch is None:
                                    continue
                                k = key(o.get("id"), (li or {}).get("lineNo"), (sub or {}).get("sublineNo"), (ch or {}).get("id"), (d or {}).get("id"))
                                ctx = _ctx(
                                    r,
                                    **{
                                        "order.lineItems": li,
                                        "order.lineItems.sublineItems": sub,
                                        "order.lineItems.charges": ch,
                                        "order.lineItems.charges.taxes": tx,
                                        "order.lineItems.charges.discounts": d,
                                    },
                                )
                                if name == "order_promotion":
                                    bag = (d or {}).get("customAttributes")
                                    derived = [k, attr(bag, "promoCode"), attr(bag, "promoDescription"), attr(bag, "promoId")]
                                elif name == "order_line_charges":
                                    det = (ch or {}).get("detail") or {}
                                    orig = det.get("originalChargeAmount") if det.get("originalChargeAmount") is not None else det.get("amount")
                                    derived = [k, attr((ch or {}).get("customAttributes"), "Reference"), money(orig)]
                                else:
                                    derived = [k]
                                emit(ctx, derived)
        elif name == "order_line_relationship":
            for rel in elements(o.get("lineItemRelationships")):
                x = rel or {}
                k = key(o.get("sellerId"), o.get("id"), x.get("relationshipType"), x.get("parentLineId"), x.get("childLineId"))
                emit(_ctx(r, **{"order.lineItemRelationships": rel}), [k])
        elif name == "order_customer_info":
            for a in elements(o.get("addresses")):
                emit(_ctx(r, **{"order.addresses": a}), [])
        elif name == "order_line_status":
            for li in elements(o.get("lineItems")):
                for sub in elements((li or {}).get("sublineItems")):
                    k = key(o.get("sellerId"), o.get("id"), (sub or {}).get("sublineNo"))
                    emit(_ctx(r, **{"order.lineItems": li, "order.lineItems.sublineItems": sub}), [k])
        elif name == "order_references":
            base = mapped(_ctx(r), columns)

            def add(k, scope, bag):
                for a in inner(bag):
                    if a is None:
                        continue
                    rows.append(tuple(base) + (lin, k, scope, a.get("name"), a.get("value")))
                    positions.append(pos)

            add(key(o.get("sellerId"), o.get("id")), "ORDER", o.get("customAttributes"))
            for ch in inner(o.get("charges")):
                if ch is not None:
                    add(key(o.get("id")), "CHARGES", ch.get("customAttributes"))
            for li in inner(o.get("lineItems")):
                if li is None:
                    continue
                add(key(o.get("sellerId"), o.get("id"), li.get("lineNo")), "LINE", li.get("customAttributes"))
                for sub in elements(li.get("sublineItems")):
                    for ch in inner(li.get("charges")):
                        if ch is None:
                            continue
                        for d in elements(ch.get("discounts")):
                            k = key(o.get("id"), li.get("lineNo"), (sub or {}).get("sublineNo"), ch.get("id"), (d or {}).get("id"))
                            add(k, "LINE_CHARGES", ch.get("customAttributes"))
            for pm in inner(o.get("paymentMethods")):
                if pm is None:
                    continue
                code = pm.get("code")
                acct = {"CREDIT_CARD": pm.get("creditCardNumber"), "PAYPAL": pm.get("payPalNumber"), "STORED_VALUE_CARD": pm.get("storedValueCardNumber")}.get(code)
                add(lenient(o.get("id"), pm.get("tenderType"), acct), "PAYMENT", pm.get("customAttributes"))
        else:
            raise KeyError(name)
    if name == "order_references":
        lineage_at = len(columns)
    return dedup(rows, positions, lineage_at)
