"""Inputs shared by the jobs: the order records and the column mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.plans.mapping import Mapping, read_column_map
from flatbed.session import read_table
from flatbed.sources.messages import classify, good_documents
from flatbed.sources.schema import ORDER_DOCUMENT

# The load time written into lineage ids when a batch job is given none.
DEFAULT_BATCH_TIME = "2026-04-01 00:00:00"

ORDER_MESSAGES = "order_messages"
COLUMN_MAP = "column_map"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bus records table."""
    return read_table(spark, data_dir, ORDER_MESSAGES)


def mapping(spark: SparkSession, data_dir: str) -> Mapping:
    """The column mapping, deployed and alternate columns together."""
    return read_column_map(read_table(spark, data_dir, COLUMN_MAP))


def classified(spark: SparkSession, data_dir: str, schema: T.StructType = ORDER_DOCUMENT) -> DataFrame:
    return classify(records(spark, data_dir), schema, spread=True)


def good(spark: SparkSession, data_dir: str, schema: T.StructType = ORDER_DOCUMENT) -> DataFrame:
    return good_documents(classified(spark, data_dir, schema))


def batch_time(value: str = DEFAULT_BATCH_TIME) -> Column:
    return F.lit(value)
