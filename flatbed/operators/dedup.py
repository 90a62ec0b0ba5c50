"""Removing duplicate staging rows.

Within one load, rows that are equal in every column but the lineage id
appear once (NULLs compare equal), and the kept lineage id is that of the
lowest (partition, offset), so the result does not depend on the order in
which records were read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION = "_partition"
OFFSET = "_offset"


def dedup_rows(df: DataFrame, lineage: str | None = "DW_SOURCE_ID", order: Sequence[str] = (PARTITION, OFFSET)) -> DataFrame:
    """Distinct rows over all columns but ``lineage`` and the ``order`` columns.

    One shuffle on all the kept columns; map-side partial aggregation folds
    copies inside each task before anything is sent.  The ``order`` columns
    are dropped from the result, and the column order is kept.
    """
    hidden = set(order) | ({lineage} if lineage else set())
    keys = [c for c in df.columns if c not in hidden]
    if lineage is None or lineage not in df.columns:
        return df.select(*keys).distinct()
    first = F.min_by(F.col(lineage), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*keys).agg(first.alias(lineage))
    return out.select(*[c for c in df.columns if c not in set(order)])
