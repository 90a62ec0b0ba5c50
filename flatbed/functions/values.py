"""Value conversions for staging columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.sources.schema import MONEY, MONEY_TYPE, RATE, RATE_TYPE

#: A whole number as JSON writes it, and nothing after it.
WHOLE_NUMBER = r"^(0|-?[1-9][0-9]*)\z"
#: Text that names a day; a time alone would be read as one of today.
DATED = r"^\s*[+-]?\d{4,}-\d"


def integer_flag(c: Column, source: T.DataType) -> Column:
    """The INTEGER rule: true/'true' give 1, false/'false' give 0, a whole
    number or its exact text gives that number, anything else NULL.

    Case and spaces matter, so 'TRUE', ' true' and 'yes' give NULL.
    """
    if isinstance(source, T.BooleanType):
        return c.cast("int")
    if isinstance(source, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.try_cast("int")
    if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(c == F.floor(c), c.try_cast("int"))
    text = c.cast("string")
    return (
        F.when(text == "true", F.lit(1))
        .when(text == "false", F.lit(0))
        .when(F.regexp_like(text, F.lit(WHOLE_NUMBER)), text.try_cast("int"))
        .cast("int")
    )


def flag_to_int(c: Column) -> Column:
    """A text flag as an integer, by the INTEGER rule."""
    return integer_flag(c, T.StringType())


def as_money(c: Column) -> Column:
    """A JSON number as ``decimal(17,2)``, rounding half away from zero."""
    return c.try_cast(MONEY_TYPE)


def as_rate(c: Column) -> Column:
    """A JSON number as ``decimal(17,6)``."""
    return c.try_cast(RATE_TYPE)


def staging_value(c: Column, field: T.StructField | None, integer: bool) -> tuple[Column, T.DataType]:
    """Convert a document leaf to its staging type.

    Text stays text; money and rates become decimals; INTEGER columns follow
    the INTEGER rule; any other scalar becomes its JSON text.  A leaf that is
    not in the schema gives a NULL of the staging type.
    """
    if field is None:
        out_type: T.DataType = T.IntegerType() if integer else T.StringType()
        return F.lit(None).cast(out_type), out_type
    dtype = field.dataType
    if integer:
        return integer_flag(c, dtype), T.IntegerType()
    kind = field.metadata.get("kind")
    if kind == MONEY:
        return as_money(c), MONEY_TYPE
    if kind == RATE:
        return as_rate(c), RATE_TYPE
    if isinstance(dtype, T.StringType):
        return c, T.StringType()
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false")), T.StringType()
    return c.cast("string"), T.StringType()


def truncate_text(c: Column, width: int) -> Column:
    """The first ``width`` characters (code points) of a text; NULL stays NULL."""
    return F.substring(c, 1, width)


def round_measure(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and keep that scale."""
    return F.round(c, scale).cast(T.DecimalType(17, scale))


def pick_by_code(code: Column, cases: dict[str, Column]) -> Column:
    """The column chosen by an exact, case-sensitive code; NULL for any other code."""
    out = None
    for value, chosen in cases.items():
        out = F.when(code == value, chosen) if out is None else out.when(code == value, chosen)
    return out if out is not None else F.lit(None)


def as_instant(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset as a timestamp; NULL when unreadable or without a date."""
    return F.when(F.regexp_like(text, F.lit(DATED)), text.try_cast("timestamp"))
