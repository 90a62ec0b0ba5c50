"""Flattening nested arrays.

A table explodes only the arrays its grain names, parents first, so unrelated
sibling arrays never multiply each other.  Each exploded element becomes a
column with an alias; a path under an exploded array is read from that
element, and a path under no exploded array from the document itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.sources.schema import field_at, known_path


@dataclass(frozen=True)
class Explode:
    """One array to explode: its dotted path, the alias of its element, and
    whether a missing, NULL or empty array keeps one row with a NULL element."""

    path: str
    alias: str
    outer: bool = True


def resolve(path: str, exploded: Mapping[str, str | Column]) -> Column:
    """Column for a dotted document path, read from the deepest exploded ancestor.

    An ancestor is bound to a column name (an exploded element) or to a
    column itself (an element inside a higher-order function).
    """
    steps = path.split(".")
    base: Column | None = None
    rest = steps
    for k in range(len(steps), 0, -1):
        prefix = ".".join(steps[:k])
        if prefix in exploded:
            bound = exploded[prefix]
            base = bound if isinstance(bound, Column) else F.col(bound)
            rest = steps[k:]
            break
    if base is None:
        base = F.col(steps[0])
        rest = steps[1:]
    for step in rest:
        base = base[step]
    return base


def crosses_unexploded_array(schema: T.StructType, path: str, exploded: dict[str, str]) -> bool:
    """Whether a path passes through an array that is not exploded (its values would be lists)."""
    steps = path.split(".")
    for k in range(1, len(steps)):
        prefix = ".".join(steps[:k])
        f = field_at(schema, prefix)
        if f is not None and isinstance(f.dataType, T.ArrayType) and prefix not in exploded:
            return True
    return False


def explode_arrays(df: DataFrame, arrays: Sequence[Explode], exploded: dict[str, str] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Explode arrays in order; returns the frame and the path→alias map.

    An outer explode keeps one row with a NULL element for a missing, NULL
    or empty array; a NULL element is itself one row.  An inner explode drops
    the row instead.
    """
    done = dict(exploded or {})
    out = df
    for a in arrays:
        source = resolve(a.path, done)
        gen = F.explode_outer(source) if a.outer else F.explode(source)
        out = out.select("*", gen.alias(a.alias))
        done[a.path] = a.alias
    return out, done


def flatten_arrays(df: DataFrame, paths: Sequence[str], keep_empty: bool = True, schema: T.StructType | None = None) -> DataFrame:
    """Explode a list of arrays, parents first, into one flat frame.

    Empty or NULL arrays leave one row with a NULL element, and sibling arrays
    multiply.  With a ``schema``, paths match its fields in any case, and those
    that it lacks are skipped.  With
    ``keep_empty=False`` a row is dropped when the last array's element is NULL.
    Element columns are named after the path, with dots as underscores.
    """
    wanted = list(paths) if schema is None else [p for p in (known_path(schema, p) for p in paths) if p is not None]
    arrays = [Explode(p, p.replace(".", "_")) for p in wanted]
    out, _ = explode_arrays(df, arrays)
    if not keep_empty and arrays:
        out = out.where(F.col(arrays[-1].alias).isNotNull())
    return out


def count_or_one(arr: Column) -> Column:
    """Element count of an array, counting a missing, NULL or empty array as one."""
    return F.greatest(F.coalesce(F.size(arr), F.lit(0)), F.lit(1)).cast("long")


def sum_over(arr: Column, per_element) -> Column:
    """Sum of ``per_element(x)`` over an array as bigint; 0 for a NULL or empty array."""
    zero = F.lit(0).cast("long")
    return F.coalesce(F.aggregate(arr, zero, lambda acc, x: acc + per_element(x)), zero)
