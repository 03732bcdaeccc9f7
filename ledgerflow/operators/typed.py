"""The typed profile: running balances per record key from validated typed events.

An accepted event changes its key's balance by plus the absolute deposit amount when it has a
deposit (a withdrawal in the same event is then ignored), else by minus the absolute withdrawal
amount. Zero changes still produce a row. Events are grouped by record key (not by id) and
ordered by record time, partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import utc_day
from ledgerflow.operators.running import DEFAULT_BUCKET_SECONDS, running_sum, time_bucket
from ledgerflow.sources.logs import LOG_ORDER

RUNNING_COLUMNS = ["partition", "offset", "key", "id", "saldo"]


def typed_change(withdrawn: Column | None = None, deposit: Column | None = None) -> Column:
    """The balance change of an event under the typed rules."""
    w = F.col("withdrawn") if withdrawn is None else withdrawn
    d = F.col("deposit") if deposit is None else deposit
    return F.when(d.isNotNull(), F.abs(d["amount"])).otherwise(-F.abs(w["amount"]))


def typed_running_balance(valid_events: DataFrame, start: DataFrame | None = None,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                          heavy: DataFrame | None = None) -> DataFrame:
    """One row per accepted event with a non-NULL key: the key's balance after the event.

    ``start`` (``key, start``) gives opening balances; keys without one start at 0. The running
    sum of the ``heavy`` keys (all, without a list) is computed per time bucket and carried across
    buckets, so a hot key is not sorted in a single task. Output keeps ``record_time`` for reports that need the event order.
    """
    rows = (valid_events.filter(F.col("key").isNotNull())
            .select("partition", "offset", "record_time", "key", "id",
                    typed_change().alias("change")))
    out = running_sum(rows, ["key"], LOG_ORDER, "change", "saldo",
                      time_bucket(F.col("record_time"), bucket_seconds), start=start, heavy=heavy)
    return out.select("partition", "offset", "record_time", "key", "id", "saldo")


def opening_balances(stored: DataFrame) -> DataFrame:
    """``key, start`` from stored state: its saldo, or 0 for a closed account."""
    return stored.select("key", F.when(F.col("closed"), F.lit(0).cast("bigint"))
                         .otherwise(F.col("saldo")).alias("start"))


def typed_final_balances(valid_events: DataFrame, stored: DataFrame) -> DataFrame:
    """The account state after the events: for a key with accepted events, its opening balance
    plus the sum of its changes, with the id of its last event; for other keys, the stored state
    unless the account is closed.

    This equals the last row of the running balance per key, computed as one partially
    aggregated ``groupBy`` (a hot key is pre-summed per task) instead of a running sum.
    """
    per_key = (valid_events.filter(F.col("key").isNotNull())
               .groupBy("key")
               .agg(F.count(F.lit(1)).alias("events"), F.sum(typed_change()).alias("change"),
                    F.max_by("id", F.struct(*LOG_ORDER)).alias("last_id")))
    state = stored.select("key", "id", "saldo", "closed")
    touched = F.col("events").isNotNull()
    opening = F.when(F.col("closed"), F.lit(0)).otherwise(F.coalesce("saldo", F.lit(0)))
    return (per_key.join(state, "key", "full_outer")
            .filter(touched | ~F.col("closed"))
            .select("key", F.when(touched, F.col("last_id")).otherwise(F.col("id")).alias("id"),
                    F.when(touched, opening + F.col("change")).otherwise(F.col("saldo")).alias("saldo")))


def overdrawn_accounts(running: DataFrame) -> DataFrame:
    """Per key whose running balance went below zero: the lowest balance, the record time of the
    first negative row, and how many rows were negative."""
    neg = running.filter(F.col("saldo") < 0)
    return neg.groupBy("key").agg(
        F.min("saldo").alias("min_saldo"),
        F.min_by("record_time", F.struct(*LOG_ORDER)).alias("first_negative"),
        F.count(F.lit(1)).alias("negative_events"))


# Epoch milliseconds of the years 1 to 9999, which Spark and its clients can show as timestamps.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def event_time_assignment(checked: DataFrame) -> DataFrame:
    """Event time per typed record: the payload timestamp (epoch ms, UTC) for accepted events,
    else the record time; ``source`` says which. A payload timestamp outside the years 1 to 9999
    gives a NULL time."""
    valid = F.col("valid")
    payload = F.when(F.col("timestamp").between(FIRST_MS, LAST_MS), F.timestamp_millis("timestamp"))
    return checked.select(
        "partition", "offset",
        F.when(valid, payload).otherwise(F.col("record_time"))
        .alias("event_time"),
        F.when(valid, F.lit("payload")).otherwise(F.lit("record")).alias("source"))


def rejected_events_report(checked: DataFrame) -> DataFrame:
    """Rejected typed records counted per UTC day of record time and reason."""
    return (checked.filter(~F.col("valid"))
            .groupBy(utc_day(F.col("record_time")).alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))
