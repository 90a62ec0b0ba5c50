"""The column mapping: which document path feeds which staging column.

The mapping is configuration that shapes the plan (one select per table), so
it is read on the driver.  It has one row for each staging column.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MappedColumn:
    """One staging column: its name, document path, declared width and INTEGER tag."""

    name: str
    json_path: str
    width: int | None = None
    integer: bool = False
    position: int = 0


Mapping = dict[str, tuple[MappedColumn, ...]]


def read_column_map(df: DataFrame, mappings: Iterable[str] | None = ("deployed", "alternate")) -> Mapping:
    """Per table, its mapped columns in position order.

    ``mappings`` selects the mapping variants to use; by default the tables
    hold the union of the deployed and alternate mappings.  None takes every
    row, for a table that holds one mapping.  A column named twice within a
    table is an error.
    """
    wanted = df if mappings is None else df.where(F.col("mapping").isin(list(mappings)))
    rows = (
        wanted.select("position", "table_name", "column_name", "json_path", "width", "type_tag")
        .orderBy("position")
        .collect()
    )
    out: dict[str, list[MappedColumn]] = {}
    for r in rows:
        cols = out.setdefault(r["table_name"], [])
        if any(c.name == r["column_name"] for c in cols):
            raise ValueError(f"column {r['column_name']} is mapped twice in {r['table_name']}")
        cols.append(
            MappedColumn(
                name=r["column_name"],
                json_path=r["json_path"],
                width=r["width"],
                integer=(r["type_tag"] or "").upper() == "INTEGER",
                position=r["position"],
            )
        )
    return {t: tuple(c) for t, c in out.items()}


def mapping_rows(df: DataFrame) -> list[tuple[int, str, str, str]]:
    """(position, table, column, path) of every mapping row, in position order."""
    rows = (
        df.select("position", "table_name", "column_name", "json_path")
        .orderBy("position")
        .collect()
    )
    return [(r[0], r[1], r[2], r[3]) for r in rows]
