"""Bus records: decoding, parsing and sorting good records from bad ones.

A bus record has Kafka's shape (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp`` ...).  Everything here is a column expression over
such a DataFrame, so the same code serves a batch read of landed records and
a micro-batch of a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.sources.schema import ANY, ORDER_DOCUMENT

CORRUPT = "_corrupt_record"

EMPTY = "EMPTY"
MALFORMED = "MALFORMED"
NO_ORDER_ID = "NO_ORDER_ID"

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def utf8_text(value: Column) -> Column:
    """Binary as UTF-8 text; NULL when NULL or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Keep partition, offset and record time, and decode the value to text.

    Partition and offset stay numeric so that they sort as numbers.
    """
    return records.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("value")).alias("value"),
    )


def parse_one(text: Column, value_type: T.DataType) -> Column:
    """Parse text that must be exactly one JSON value: a struct of ``value``, ``end`` and the corrupt-record field.

    Spark's parser stops after the first value and ignores what follows, so
    the text is read as one field of an object with a field behind it: ``end``
    is 1 only if nothing but white space stood after the value.
    """
    schema = T.StructType(
        [T.StructField("value", value_type), T.StructField("end", T.IntegerType()), T.StructField(CORRUPT, T.StringType())]
    )
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), schema, PARSE_OPTIONS)


def is_one(parsed: Column) -> Column:
    """Whether ``parse_one`` read one whole value, of the kinds asked for."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & parsed["end"].eqNullSafe(1) & parsed["value"].isNotNull()


def parse_schema(schema: T.StructType) -> T.StructType:
    """The document schema with the order id as a variant, which keeps its JSON kind."""
    fields = []
    for f in schema.fields:
        if f.name == "order" and "id" in f.dataType.fieldNames():
            inner = [T.StructField("id", T.VariantType()) if g.name == "id" else g for g in f.dataType.fields]
            f = T.StructField("order", T.StructType(inner))
        fields.append(f)
    return T.StructType(fields)


#: A key ahead of what a text or whole-number field of the parse cannot take as it stands: an object, an array,
#: or a number that is not written as a short whole one.
UNUSUAL = r'"([\w\\]+)"\s*:\s*(?:[\[{]|-?\d+[.eE]|-?\d{19}|-0)'

NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


@dataclass(frozen=True)
class FieldNames:
    """Names of a schema's text fields, arrays of text, and whole-number fields."""

    texts: frozenset[str]
    text_arrays: frozenset[str]
    wholes: frozenset[str]

    @classmethod
    def of(cls, schema: T.StructType) -> FieldNames:
        found: dict[type, set[str]] = {T.StringType: set(), T.ArrayType: set(), T.LongType: set()}

        def walk(dtype: T.DataType) -> None:
            for f in dtype.fields if isinstance(dtype, T.StructType) else ():
                inner = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else None
                if inner is None or isinstance(inner, T.StringType) and f.metadata.get("kind") != ANY:
                    found.setdefault(type(f.dataType), set()).add(f.name)
                walk(inner or f.dataType)

        walk(schema)
        return cls(*(frozenset(found[t]) for t in (T.StringType, T.ArrayType, T.LongType)))


def is_unusual(text: Column, names: FieldNames) -> Column:
    """Whether a text or whole-number field may hold what the parse would not keep as sent.

    Looks at names only, wherever they stand, so that usual documents need one
    pass of a pattern.  A quoted name before a colon can only be a key: inside
    JSON text, quotes are escaped.  Keys with escapes in them count as unusual.
    """
    keys = F.regexp_extract_all(text, F.lit(UNUSUAL), F.lit(1))
    unusual = F.arrays_overlap(keys, F.array(*[F.lit(n) for n in sorted(names.texts | names.wholes)]))
    unusual |= F.contains(F.array_join(keys, ","), F.lit("\\"))
    return unusual | text_array_with(text, names, r"[^\"\s\]]")


def text_array_with(text: Column, names: FieldNames, first: str) -> Column:
    """Whether an array of text has an element that starts like ``first``, a pattern."""
    arrays = "|".join(sorted(names.text_arrays)) or "(?!)"
    scalar = rf"(?:{STRING}|true|false|null|{NUMBER})"
    return F.regexp_like(text, F.lit(rf'"(?:{arrays})"\s*:\s*\[(?:\s*{scalar}\s*,)*?\s*{first}'))


def exact_numbers(text: Column, names: FieldNames) -> Column:
    """The document with the numbers of text fields in quotes, so that `1.10` stays `1.10`.

    A whole-number field loses a fraction of zeros; one with any other fraction,
    an exponent or too many digits holds a number, but no whole one, and becomes NULL.
    """
    texts, wholes, arrays = ("|".join(sorted(n)) or "(?!)" for n in (names.texts, names.wholes, names.text_arrays))
    for pattern, replacement in (
        (rf'("(?:{texts})"\s*:\s*)({NUMBER})', '$1"$2"'),
        (rf'(\G(?!\A)\s*,|"(?:{arrays})"\s*:\s*\[)((?:\s*(?:{STRING}|true|false|null)\s*,)*+\s*)({NUMBER})', '$1$2"$3"'),
        (rf'("(?:{wholes})"\s*:\s*-?\d+)\.0+(?![\deE])', "$1"),
        (rf'("(?:{wholes})"\s*:\s*)(?:-?\d+(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|-?\d{{19,}})', "$1null"),
    ):
        text = F.regexp_replace(text, F.lit(pattern), F.lit(replacement))
    return text


def kinds_schema(dtype: T.DataType) -> T.DataType | None:
    """The text fields of a schema as variants, which keep their JSON kind; None without any."""
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.ArrayType):
        inner = kinds_schema(dtype.elementType)
        return inner and T.ArrayType(inner)
    if isinstance(dtype, T.StructType):
        fields = [(f.name, kinds_schema(f.dataType)) for f in dtype.fields if f.metadata.get("kind") != ANY]
        return T.StructType([T.StructField(n, t) for n, t in fields if t]) if any(t for _, t in fields) else None
    return None


def holds_nested(known: Column, names: FieldNames) -> Column:
    """Whether any text field holds an object or array, in a document read by ``kinds_schema``.

    Written anew, such a document has no fields but the schema's, so that the
    name ahead of an object or array tells enough.
    """
    text = F.to_json(known)
    keys = F.regexp_extract_all(text, F.lit(r'"(\w+)":[\[{]'), F.lit(1))
    nested = F.arrays_overlap(keys, F.array(*[F.lit(n) for n in sorted(names.texts)]))
    return F.coalesce(nested | text_array_with(text, names, r"[\[{]"), F.lit(False))


def reject_reason(raw: Column, text: Column, parsed: Column, order_id: Column, nested: Column) -> Column:
    """Why a record cannot be loaded, or NULL for a good record.

    The first matching reason wins: EMPTY (no value, or only white space),
    MALFORMED (not UTF-8, not one JSON object, or a field of the wrong kind;
    ``nested`` tells of text fields that hold an object or array),
    NO_ORDER_ID (no order, or an order id that is not a non-empty text).
    """
    return (
        F.when(raw.isNull(), F.lit(EMPTY))
        .when(text.isNotNull() & F.regexp_like(text, F.lit(r"^\s*$")), F.lit(EMPTY))
        .when(text.isNull() | ~is_one(parsed) | nested, F.lit(MALFORMED))
        .when(order_id.isNull() | (F.length(order_id) < 1), F.lit(NO_ORDER_ID))
    )


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Records spread over at least as many partitions as the cluster has cores.

    Parsing is the costliest step per record.  Input that arrives in fewer
    partitions than cores (one large file with one row group, a small
    micro-batch) is spread round-robin first, so every core parses; input
    that already has enough partitions, as any large input does, is left
    as it is and never shuffled for this.  Streams are left as they are.

    Meant for input read straight from a table: for input that ends in a
    shuffle, asking for the partition count runs the shuffle stages.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores)


def classify(
    records: DataFrame,
    schema: T.StructType = ORDER_DOCUMENT,
    keep: tuple[str, ...] = ("timestamp",),
    value_col: str = "value",
    partition_col: str = "partition",
    offset_col: str = "offset",
    spread: bool = False,
) -> DataFrame:
    """Parse every record and tag it with its reject reason.

    ``spread`` applies ``spread_for_parsing`` first; pass it for input read
    straight from a table, whose partition count is known without running
    anything.

    Output columns: ``partition``, ``offset``, the ``keep`` columns,
    ``raw_value`` (binary, or text when the input is text), ``value`` (text),
    ``doc`` (the parsed document), ``order_id`` (when it is a text) and ``reason``.
    """
    is_text = isinstance(records.schema[value_col].dataType, T.StringType)
    narrow = records.select(
        F.col(partition_col).alias("partition"),
        F.col(offset_col).alias("offset"),
        *[F.col(k) for k in keep],
        F.col(value_col).alias("raw_value"),
    )
    if spread:
        narrow = spread_for_parsing(narrow)
    raw = F.col("raw_value")
    text = raw if is_text else utf8_text(raw)
    names = FieldNames.of(schema)
    staged = narrow.select("*", text.alias("value")).withColumn("_unusual", F.coalesce(is_unusual(F.col("value"), names), F.lit(False)))
    unusual, value = F.col("_unusual"), F.col("value")
    exact = F.when(unusual, exact_numbers(value, names)).otherwise(value)
    kinds = kinds_schema(schema)
    staged = staged.withColumns(
        {
            "_parsed": parse_one(exact, parse_schema(schema)),
            # Only unusual documents are read a second time, for the kind of each text field.
            "_kinds": F.when(unusual, parse_one(value, kinds)["value"]),
        }
    )
    parsed, sent = F.col("_parsed"), F.col("_kinds")
    order = parsed["value"]["order"]
    id_text = F.try_variant_get(order["id"], "$", "string")
    id_sent = F.when(unusual, sent["order"]["id"]).otherwise(order["id"])
    order_id = F.when(F.schema_of_variant(id_sent) == "STRING", id_text)
    nested = F.when(unusual, holds_nested(sent, names)).otherwise(False)
    parts = {f.name: parsed["value"][f.name] for f in schema.fields}
    parts["order"] = order.withField("id", id_text)
    return staged.select(
        *[c for c in staged.columns if c not in ("_unusual", "_parsed", "_kinds")],
        F.struct(*[c.alias(n) for n, c in parts.items()]).alias("doc"),
        order_id.alias("order_id"),
        reject_reason(F.col("raw_value"), F.col("value"), parsed, order_id, nested).alias("reason"),
    )


def select_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """``df.where(keep).select(*columns)``, with the document parsed once per record.

    A plain ``where`` on a column computed by ``from_json`` is pushed below
    the projection that computes it, and the parse is inlined into every
    reference: the predicate and each selected field parse the text again.
    Filtering the projected rows inside a generator stops that rewrite, so
    each record is parsed exactly once however many fields are read.
    """
    row = F.struct(keep.alias("_keep"), *columns)
    return df.select(F.inline(F.filter(F.array(row), lambda r: r["_keep"]))).drop("_keep")


def good_documents(classified: DataFrame) -> DataFrame:
    """Good records with the document lifted to the top level.

    Columns: ``partition``, ``offset``, any kept columns, ``topicName``,
    ``order`` and ``customAttributes``.
    """
    kept = [c for c in classified.columns if c not in ("raw_value", "value", "doc", "order_id", "reason")]
    return select_where(
        classified,
        F.col("reason").isNull(),
        [
            *[F.col(c) for c in kept],
            F.col("doc")["topicName"].alias("topicName"),
            F.col("doc")["order"].alias("order"),
            F.col("doc")["customAttributes"].alias("customAttributes"),
        ],
    )


def unwrap_document(good: DataFrame) -> DataFrame:
    """The document's top-level parts next to the record coordinates."""
    order = F.col("order")
    return good.select(
        F.col("partition").alias("MSG_PARTITION"),
        F.col("offset").alias("MSG_OFFSET"),
        F.col("topicName").alias("TOPIC_NAME"),
        F.col("customAttributes")["ORDER_REQUEST_ORIGIN"].alias("REQUEST_ORIGIN"),
        order["sellerId"].alias("SELLER_ID"),
        order["id"].alias("ORDER_ID"),
        F.size(order["lineItems"]).alias("LINE_COUNT_RAW"),
    ).select(
        "MSG_PARTITION",
        "MSG_OFFSET",
        "TOPIC_NAME",
        "REQUEST_ORIGIN",
        "SELLER_ID",
        "ORDER_ID",
        # size() of a NULL array is -1 outside ANSI and NULL under it; both mean "no array".
        F.when(F.col("LINE_COUNT_RAW") >= 0, F.col("LINE_COUNT_RAW")).cast("int").alias("LINE_COUNT"),
    )
