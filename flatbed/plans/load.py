"""Loading one batch of records into the order tables.

A batch is written as: dead letters, then every order table, then the
success ledger (the commit marker: a batch without a ledger is incomplete),
then one audit append.  Every output is a Parquet folder partitioned by
``batch``; a batch writes only its own ``batch=N`` folder, so a replay
of batch N replaces what N wrote before and never touches other batches.

Where records carry their topic, dead letters and ledger keep it beside the
partition and offset, which only together identify a record.
"""

from __future__ import annotations

import threading
import traceback
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatbed.plans.isolate import failing_records, mark_failed
from flatbed.plans.mapping import Mapping
from flatbed.plans.tables import SPECS, TABLE_NAMES, build_table, mapped_table, missing_paths, read_paths
from flatbed.sources.messages import classify, good_documents, select_where
from flatbed.sources.schema import ORDER_DOCUMENT, keep_paths

DEAD_LETTER = "dead_letter"
SUCCESS_LEDGER = "success_ledger"
BATCH_AUDIT = "batch_audit"
STAGED = "_staged"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("BATCH_ID", T.LongType()),
        T.StructField("TABLE_NAME", T.StringType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("ROW_COUNT", T.LongType()),
        T.StructField("ERROR", T.StringType()),
        T.StructField("FINGERPRINT", T.StringType()),
    ]
)

# Order tables written at once by one batch load.
PARALLEL_WRITES = 4

OK = "OK"
ERROR = "ERROR"
SKIPPED = "SKIPPED"
#: A failed attempt after which the records that caused it were set aside.
ISOLATED = "ISOLATED"

#: Scratch copies of tables, written in search of records that fail.
ATTEMPTS = "_attempts"


@dataclass
class AuditRow:
    batch_id: int
    table: str
    status: str
    rows: int | None
    error: str | None = None
    fingerprint: str | None = None


def topic_column(classified: DataFrame) -> list[Column]:
    return [F.col("topic").alias("TOPIC")] if "topic" in classified.columns else []


def dead_letters(classified: DataFrame) -> DataFrame:
    """Unusable records, one row each, with the reason they were diverted."""
    return select_where(
        classified,
        F.col("reason").isNotNull(),
        [
            F.col("order_id").alias("ORDER_ID"),
            F.col("partition").alias("MSG_PARTITION"),
            F.col("offset").alias("MSG_OFFSET"),
            F.col("value").alias("MSG_VALUE"),
            F.col("reason").alias("REASON"),
            *topic_column(classified),
        ],
    )


def success_ledger(classified: DataFrame) -> DataFrame:
    """One order id per good record, not deduplicated."""
    return select_where(
        classified,
        F.col("reason").isNull(),
        [
            F.col("order_id").alias("ORDER_ID"),
            F.col("partition").alias("MSG_PARTITION"),
            F.col("offset").alias("MSG_OFFSET"),
            *topic_column(classified),
        ],
    )


def raw_archive(classified: DataFrame) -> DataFrame:
    """Every record, good or bad: order id, coordinates and message text."""
    return classified.select(
        F.col("order_id").alias("ORDER_ID"),
        F.col("partition").alias("MSG_PARTITION"),
        F.col("offset").alias("MSG_OFFSET"),
        F.col("value").alias("MSG_VALUE"),
    )


@lru_cache(maxsize=1_000)
def row_digest(columns: tuple[str, ...]) -> Column:
    """A hash of a row; NULLs count by their column, so they differ from empty text and do not move."""
    return F.xxhash64(*[part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])


@dataclass
class Written:
    """What a write has put down: its rows, and a fingerprint that neither their order nor their files change."""

    rows: int
    fingerprint: str


def write_measured(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", options: dict | None = None) -> Written:
    """Write a frame; rows and fingerprint are observed while writing, not by reading the output again."""
    obs = Observation()
    total = F.sum(row_digest(tuple(df.columns)).cast("decimal(20,0)"))
    seen = df.observe(obs, F.count(F.lit(1)).alias("rows"), total.cast("string").alias("fingerprint"))
    seen.write.format(fmt).options(**(options or {})).mode(mode).save(path)
    return Written(int(obs.get["rows"]), obs.get["fingerprint"] or "0")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", options: dict | None = None) -> int:
    """Write a frame and return the number of rows written."""
    return write_measured(df, path, mode, fmt, options).rows


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append a frame to a database table over a plain JDBC connection."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties or {})


def stage(classified: DataFrame, path: str) -> DataFrame:
    """Write parsed, classified records once and read them back.

    Later steps read only the columns they need from the nested Parquet copy
    (each table requests exactly the leaf columns it uses), so the JSON text
    is parsed once per batch however many tables are built.
    """
    spark = classified.sparkSession
    classified.select(
        "partition",
        "offset",
        *[c for c in classified.columns if c not in ("partition", "offset", "raw_value", "value", "doc", "order_id", "reason")],
        "order_id",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.col("doc")["topicName"].alias("topicName"),
        F.col("doc")["order"].alias("order"),
        F.col("doc")["customAttributes"].alias("customAttributes"),
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def staged_good(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull()).drop("reason", "value", "order_id")


def load_batch(
    spark: SparkSession,
    records: DataFrame,
    mapping: Mapping,
    out_dir: str,
    batch_time: Column,
    batch_id: int = 0,
    schema: T.StructType = ORDER_DOCUMENT,
    mode: str = "overwrite",
    tables: Sequence[str] = TABLE_NAMES,
    on_error: str = "raise",
    stage_records: bool = True,
    after_write: Callable[[int, str], None] | None = None,
    classified: DataFrame | None = None,
    spread: bool = False,
    parallel_writes: int = PARALLEL_WRITES,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    isolated: list[Row] | None = None,
    earlier: Sequence[AuditRow] = (),
    further: Sequence[str] = (),
    **table_options,
) -> list[AuditRow]:
    """Load one batch of bus records into the order tables under ``out_dir``.

    ``mode`` is the save mode of each ``batch`` folder; ``spread`` is passed
    to ``classify`` for records read straight from a table.  ``on_error``:
    ``raise`` records the failure in the audit and raises, so that a stream
    replays the batch; ``dead_letter`` empties the outputs the batch had
    written, diverts all its records to the dead letters (good ones with
    reason ``BATCH_FAILED``), and audits what is then on disk; ``isolate``
    finds the records that no order table loads even alone, sends only them to
    the dead letters (``LOAD_FAILED``) and loads the rest.  Their places are
    added to ``isolated``, and the audit keeps the error of each failed attempt,
    as it does the rows of ``earlier``.  ``after_write`` is called with
    (batch_id, output name) after each output is written; ``prepare`` is a step
    of the caller's own over the good documents behind each order table.
    ``further`` names tables of the mapping that are not order tables; each is
    written beside them, with the grain that its mapped paths give.

    The order tables are independent, so up to ``parallel_writes`` of them
    are written at once as concurrent Spark jobs, which keeps the cluster
    busy while one table's job waits on its last tasks.  Once one fails, no
    other is started.  Dead letters come first and the success ledger is
    written only after every table.
    """
    part = f"batch={batch_id}"
    specs = SPECS | {name: mapped_table(name, mapping[name]) for name in further}
    tables = [*(name for name in tables if name not in further), *further]
    if classified is None:
        classified = classify(records, schema, spread=spread)
    if stage_records:
        staged_path = f"{out_dir}/{STAGED}/{part}"
        data = stage(classified, staged_path)
        bad = data.where(F.col("reason").isNotNull())

        def good_for(name: str) -> DataFrame:
            # Each table reads only the leaf columns it uses from the staged copy.
            wanted = ["partition", "offset", "reason", "topicName", *read_paths(specs[name], mapping.get(name, ()), schema)]
            wanted += ["topic"] if "topic" in data.columns else []
            columns = data.schema if prepare else keep_paths(data.schema, wanted)
            return staged_good(spark.read.schema(columns).parquet(staged_path))
    else:
        data = classified
        good = good_documents(classified)
        bad = classified

        def good_for(name: str) -> DataFrame:
            return good

    def table(name: str, good: DataFrame | None = None) -> DataFrame:
        good = good_for(name) if good is None else good
        good = prepare(good) if prepare else good
        return build_table(good, specs[name], mapping.get(name, ()), batch_time, schema=schema, **table_options)

    audit: list[AuditRow] = [*earlier]
    schemas: dict[str, T.StructType] = {}
    lock = threading.Lock()
    outputs = (DEAD_LETTER, *tables, SUCCESS_LEDGER)

    def written(name: str, df: DataFrame) -> None:
        with lock:
            schemas[name] = df.schema
        put = write_measured(df, f"{out_dir}/{name}/{part}", mode)
        with lock:
            audit.append(AuditRow(batch_id, name, OK, put.rows, fingerprint=put.fingerprint))
        if after_write is not None:
            after_write(batch_id, name)

    failed = threading.Event()

    def build_and_write(name: str) -> None:
        if failed.is_set():
            return
        try:
            written(name, table(name))
        except BaseException:
            failed.set()
            raise

    current = DEAD_LETTER
    try:
        written(DEAD_LETTER, dead_letters(bad))
        buildable = []
        for name in tables:
            lacking = missing_paths(specs[name], schema)
            if lacking:
                audit.append(AuditRow(batch_id, name, SKIPPED, None, "missing paths: " + ", ".join(lacking)))
            else:
                buildable.append(name)
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            # The writers belong to the caller's Spark job group: stopping a stream cancels them.
            futures = {name: pool.submit(inheritable_thread_target(spark)(build_and_write), name) for name in buildable}
        for name, future in futures.items():
            error = future.exception()
            if error is not None:
                current = name
                raise error
        current = SUCCESS_LEDGER
        written(SUCCESS_LEDGER, success_ledger(data))
    except Exception as exc:  # the audit records the failure, whether it is raised or diverted
        error = "".join(traceback.format_exception_only(exc)).strip()
        audit = [a for a in audit if a.table != current or a.status == ISOLATED]
        if on_error == "isolate" and current in tables:

            attempts = f"{out_dir}/{ATTEMPTS}/{part}/{uuid.uuid4().hex}"

            def attempt(some: DataFrame) -> None:
                table(current, some).write.parquet(f"{attempts}/{uuid.uuid4().hex}")

            places = failing_records(good_for(current), attempt, f"{attempts}/groups")
            if places:
                if isolated is not None:
                    isolated += places
                return load_batch(
                    spark,
                    records,
                    mapping,
                    out_dir,
                    batch_time,
                    batch_id=batch_id,
                    schema=schema,
                    tables=tables,
                    on_error=on_error,
                    stage_records=stage_records,
                    after_write=after_write,
                    classified=mark_failed(classified, places),
                    parallel_writes=parallel_writes,
                    prepare=prepare,
                    isolated=isolated,
                    further=further,
                    earlier=[*(a for a in audit if a.status == ISOLATED), AuditRow(batch_id, current, ISOLATED, len(places), error)],
                    **table_options,
                )
        if on_error != "dead_letter":
            audit.append(AuditRow(batch_id, current, ERROR, None, error))
            audit.sort(key=lambda a: outputs.index(a.table))
            write_audit(spark, audit, out_dir, batch_id)
            raise
        for name, schema_written in schemas.items():
            if name != DEAD_LETTER:
                spark.createDataFrame([], schema_written).write.mode("overwrite").parquet(f"{out_dir}/{name}/{part}")
        diverted = divert_batch(classified, out_dir, batch_id)
        skipped = [a for a in audit if a.status == SKIPPED]
        lost = [n for n in outputs if n != DEAD_LETTER and n not in {a.table for a in skipped}]
        audit = [AuditRow(batch_id, DEAD_LETTER, OK, diverted), *skipped]
        audit += [AuditRow(batch_id, n, ERROR, 0, error) for n in lost]
    audit.sort(key=lambda a: outputs.index(a.table))
    write_audit(spark, audit, out_dir, batch_id)
    return audit


def divert_batch(classified: DataFrame, out_dir: str, batch_id: int) -> int:
    """Send every record of a failed batch to the dead letters; returns their number."""
    rows = classified.select(
        F.col("order_id").alias("ORDER_ID"),
        F.col("partition").alias("MSG_PARTITION"),
        F.col("offset").alias("MSG_OFFSET"),
        F.col("value").alias("MSG_VALUE"),
        F.coalesce(F.col("reason"), F.lit("BATCH_FAILED")).alias("REASON"),
        *topic_column(classified),
    )
    return write_table(rows, f"{out_dir}/{DEAD_LETTER}/batch={batch_id}")


def write_audit(spark: SparkSession, audit: list[AuditRow], out_dir: str, batch_id: int) -> None:
    """One append of the batch's audit rows (a replay replaces its own rows)."""
    rows = [(a.batch_id, a.table, a.status, a.rows, a.error, a.fingerprint) for a in audit]
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{out_dir}/{BATCH_AUDIT}/batch={batch_id}"
    )


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """An output folder as written by ``load_batch``, without the batch column.

    With a ``schema``, a folder that no batch has written yet is empty, not an error.
    """
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(f"{out_dir}/{name}").drop("batch")
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
