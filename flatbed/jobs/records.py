"""Record-level jobs: decoding, unwrapping, dead letters, ledger, archive, mapping checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.jobs.common import COLUMN_MAP, classified, good, records
from flatbed.jobs.loads import run_batch_load
from flatbed.plans import analysis
from flatbed.plans.load import SUCCESS_LEDGER, dead_letters, raw_archive, read_output
from flatbed.plans.mapping import mapping_rows, read_column_map
from flatbed.plans.tables import ORDER_HEADER, Paths, mapped_columns
from flatbed.session import read_table, run_dir
from flatbed.sources import messages
from flatbed.sources.schema import ORDER_DOCUMENT


# What decode_envelope returns, in DuckDB SQL over the order_messages table.
DECODE_ENVELOPE_SQL = """
SELECT "partition", "offset", "timestamp", TRY(DECODE(value)) AS value
FROM order_messages
"""


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus records reduced to partition, offset, record time and the value as text."""
    return messages.decode_envelope(records(spark, data_dir))


def unwrap_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document's top-level parts next to the record coordinates, for good records."""
    return messages.unwrap_document(good(spark, data_dir))


def appended(rows: DataFrame, name: str) -> DataFrame:
    """The rows appended to a table below the shared folder, and the table read back."""
    path = run_dir(rows.sparkSession, name)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable records with the reason they were diverted, as appended to a dead-letter table."""
    return appended(dead_letters(classified(spark, data_dir)), "dead-letter")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order id per good record, as the batch load wrote it after its tables."""
    out, _ = run_batch_load(spark, data_dir)
    return read_output(spark, out, SUCCESS_LEDGER)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's order id, coordinates and text, as appended to an archive table."""
    return appended(raw_archive(classified(spark, data_dir)), "raw-archive")


def first_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per good record, hfrNumber falling back to raNumber."""
    return analysis.first_available(good(spark, data_dir))


def project_mapping(spark: SparkSession, data_dir: str, table: str = "order_header") -> DataFrame:
    """The deployed mapping of one table, column by column, for every good record."""
    columns = read_column_map(read_table(spark, data_dir, COLUMN_MAP), mappings=("deployed",)).get(table, ())
    docs = good(spark, data_dir)
    p = Paths({}, ORDER_DOCUMENT)
    spec = ORDER_HEADER.__class__(table)
    return docs.select(
        F.col("partition").alias("MSG_PARTITION"),
        F.col("offset").alias("MSG_OFFSET"),
        *mapped_columns(p, columns, spec),
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every mapped column, how many good records carry a value at its path."""
    rows = mapping_rows(read_table(spark, data_dir, COLUMN_MAP))
    return analysis.mapping_coverage(good(spark, data_dir), rows)


def flatten_all_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per good record when all eleven arrays are exploded together."""
    return analysis.flatten_size(good(spark, data_dir))


def flatten_all_arrays_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``flatten_all_arrays`` without placeholder rows for the innermost array."""
    return analysis.flatten_size(good(spark, data_dir), inner=True)


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of byte-identical good messages, with first copy and copy count."""
    return analysis.duplicate_messages(classified(spark, data_dir))


def distinct_sublines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct subline across all records."""
    return analysis.distinct_sublines(good(spark, data_dir))


def line_subline_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered per order line."""
    return analysis.line_subline_sum(good(spark, data_dir))


def line_quantity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quantity differs from their distinct-subline total."""
    return analysis.line_quantity_mismatch(good(spark, data_dir))


def line_total_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line subline totals joined back to the subline rows."""
    return analysis.line_totals(good(spark, data_dir), "join")


def line_total_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line subline totals sent to every task when small enough, then joined."""
    return analysis.line_totals(good(spark, data_dir), "broadcast")


def line_total_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line subline totals by a window over each line's rows."""
    return analysis.line_totals(good(spark, data_dir), "window")


def promotion_attributes_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion attributes read by position in the list."""
    return analysis.promotion_attributes_by_position(good(spark, data_dir))


def round_tax_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax rates rounded to two places, with their tax counts."""
    return analysis.round_tax_percentage(good(spark, data_dir))
