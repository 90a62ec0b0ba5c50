"""Reading test tables without Spark."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def arrow(data_dir: str, name: str):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
