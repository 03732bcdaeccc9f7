"""Batch access to landed keyed logs.

A landed log is a Parquet table with the envelope ``partition, offset, record_time, key, value``.
The landing can re-write a record, so the same ``(partition, offset)`` may appear more than once;
those copies are one record. A producer retry is a different record (new offset) and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import ENVELOPE, ENVELOPE_COLUMNS

RECORD_ID = ["partition", "offset"]
# Total order of records in a log: record time, then log partition, then offset.
LOG_ORDER = ["record_time", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the landed log ``name`` from ``tables_dir`` with the envelope schema.

    With ``spread`` an under-partitioned scan is spread first (see ``spread_records``).
    """
    log = spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, name))
    return spread_records(log) if spread else log


def log_extent(spark: SparkSession, tables_dir: str, name: str) -> str:
    """What the log ``name`` holds now: first and last offset and number of rows per partition."""
    found = (read_log(spark, tables_dir, name, spread=False).groupBy("partition")
             .agg(F.min("offset"), F.max("offset"), F.count(F.lit(1))).orderBy("partition").collect())
    return ", ".join(f"{p}: {first}-{last} ({rows})" for p, first, last, rows in found)


def spread_records(log: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Hash-partition the records by id when the scan has fewer partitions than the cluster
    has cores, so that JSON decoding uses every core.

    A large log spread over many files and row groups already scans in enough tasks and is
    left alone (no shuffle). A log stored as a few large row groups would otherwise be parsed
    by a few tasks. Partitioning by ``partition, offset`` keeps landing copies together, so
    the de-duplication that follows needs no further exchange. Filters and column pruning
    still reach the Parquet scan below the exchange.
    """
    spark = log.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if log.rdd.getNumPartitions() >= target:
        return log
    return log.repartition(target, *RECORD_ID)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Keep one row per record id (``id_cols``, default ``partition, offset``).

    Landing copies are exact copies of the whole row, and decoding is deterministic, so rows
    with the same id are identical and removing duplicate rows keeps exactly one row per id.
    Grouping on every column keeps the aggregate hash-based and partially applied before the
    shuffle (a ``first()`` per column would force a sort). The shuffle hashes on columns that
    include the near-unique id, so no key is hot; input already partitioned by the id (see
    ``spread_records``) is not shuffled again. Apply it after decoding and projecting so that
    only the needed typed columns are carried. ``id_cols`` documents the record id; every row
    must carry it.
    """
    missing = [c for c in (id_cols or RECORD_ID) if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack the record id columns {missing}")
    return df.distinct()


def utc_instant(iso: str) -> Column:
    """A timestamp literal for an ISO-8601 instant, independent of the session time zone."""
    from datetime import datetime, timezone

    ts = datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def replay_range(log: DataFrame, start_offset: int = 0, end_offset: int = 1000) -> DataFrame:
    """Records with ``start_offset <= offset < end_offset`` in every partition, copies once.

    The offset bounds reach the Parquet scan as pushed filters, so only the row groups holding
    the range are read.
    """
    rows = log.filter((F.col("offset") >= start_offset) & (F.col("offset") < end_offset))
    return distinct_records(rows).select(*ENVELOPE_COLUMNS)


def records_since(log: DataFrame, since: str = "2026-03-20T00:00:00Z") -> DataFrame:
    """Records stored at or after ``since`` (a subscription that starts at that instant)."""
    rows = log.filter(F.col("record_time") >= utc_instant(since))
    return distinct_records(rows).select(*ENVELOPE_COLUMNS)


def dedupe_records(log: DataFrame) -> DataFrame:
    """The log without landing copies: one row per ``(partition, offset)``."""
    return distinct_records(log).select(*ENVELOPE_COLUMNS)


def offset_gap_report(log: DataFrame) -> DataFrame:
    """Per log partition: distinct records, extra copies, offset range, missing offsets, times.

    One aggregation pass: ``count(distinct offset)`` is computed from the per-offset copy counts
    of a first aggregate, so both stages are partial-aggregated and no offset list is gathered.
    """
    per_offset = log.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("record_time").alias("t0"),
        F.max("record_time").alias("t1"),
    )
    return per_offset.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    ).select(
        "partition", "records", "copies", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "first_time", "last_time",
    )
