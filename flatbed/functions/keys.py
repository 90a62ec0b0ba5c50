"""Key and lineage columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "-"


def _as_text(part: Column | str) -> Column:
    c = F.col(part) if isinstance(part, str) else part
    return c.cast("string")


def composite_key(*parts: Column | str) -> Column:
    """Parts joined with '-'; NULL as soon as any part is NULL."""
    texts = [_as_text(p) for p in parts]
    pieces: list[Column] = []
    for i, t in enumerate(texts):
        if i:
            pieces.append(F.lit(SEPARATOR))
        pieces.append(t)
    return F.concat(*pieces)


def lenient_key(*parts: Column | str) -> Column:
    """Parts joined with '-', a NULL part written as empty text and its dash kept.

    ``lenient_key('7', 'PR', NULL)`` is ``'7-PR-'``; ``concat_ws`` would drop the dash.
    """
    return F.array_join(F.array(*[_as_text(p) for p in parts]), SEPARATOR, "")


def lineage_id(topic: Column, batch_time: Column, partition: Column, offset: Column) -> Column:
    """``DW_SOURCE_ID``: topic, batch time, partition and offset of the source record."""
    return composite_key(topic, batch_time, partition, offset)
