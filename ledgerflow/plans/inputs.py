"""Shared first stages of the jobs: read a log, decode it, build legs, remove landing copies.

Landing copies are removed at the narrowest point of each plan: after decoding and projecting,
and after any filter, so the de-duplicating shuffle carries small typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.decode import (
    decode_account_state,
    decode_atm_events,
    decode_atm_state,
    decode_ledger_log,
    validate_typed_events,
)
from ledgerflow.operators.ledger import LEG_ID, atm_ledger
from ledgerflow.sources.logs import distinct_records, read_log

ATM_EVENTS = "atm_event_log"
TYPED_EVENTS = "typed_event_log"
LEDGER_LOG = "ledger_log"
ACCOUNT_STATE = "account_state_log"
ATM_STATE = "atm_state_log"

# Rows of one key that a single task can sort with ease.
HEAVY_ROWS = 1_000_000


def heavy_keys(spark: SparkSession, tables_dir: str, log: str, name: str = "key",
               min_rows: int = HEAVY_ROWS) -> DataFrame:
    """Record keys with more than ``min_rows`` rows in the log, as a column ``name``.

    Reads the key column alone. An account is normally the key of its events, so this also tells
    which accounts to split; results don't depend on it.
    """
    counts = read_log(spark, tables_dir, log, spread=False).filter(F.col("key").isNotNull()).groupBy("key").count()
    return counts.filter(F.col("count") > min_rows).select(F.col("key").alias(name))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded ATM events, one row per record."""
    return distinct_records(decode_atm_events(read_log(spark, tables_dir, ATM_EVENTS)))


def raw_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger legs that may still hold landing copies (de-duplicate after narrowing)."""
    return atm_ledger(decode_atm_events(read_log(spark, tables_dir, ATM_EVENTS)))


def legs(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Ledger legs, one row per ``(partition, offset, leg)``, optionally narrowed to ``columns``."""
    rows = raw_legs(spark, tables_dir)
    if columns:
        rows = rows.select(*dict.fromkeys(LEG_ID + list(columns)))
    return distinct_records(rows, LEG_ID)


def ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded ledger log rows (JSON objects only), one row per record."""
    return distinct_records(decode_ledger_log(read_log(spark, tables_dir, LEDGER_LOG)))


def typed_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed event record with its validation verdict, one row per record."""
    return distinct_records(validate_typed_events(read_log(spark, tables_dir, TYPED_EVENTS)))


def account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(decode_account_state(read_log(spark, tables_dir, ACCOUNT_STATE)))


def atm_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(decode_atm_state(read_log(spark, tables_dir, ATM_STATE)))
