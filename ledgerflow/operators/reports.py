"""Data-quality reports over decoded ATM events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import with_previous
from ledgerflow.operators.typed import typed_change

LATE_LAG_MS = 60_000


def late_event_report(events: DataFrame, max_lag_ms: int = LATE_LAG_MS) -> DataFrame:
    """Events recorded more than ``max_lag_ms`` after their payload timestamp."""
    lag = F.unix_millis("record_time") - F.col("timestamp")
    return (events.filter(F.col("timestamp").isNotNull())
            .withColumn("lag_ms", lag)
            .filter(F.col("lag_ms") > max_lag_ms)
            .select("partition", "offset", "account", "timestamp", "record_time", "lag_ms"))


def profile_disagreement_report(events: DataFrame) -> DataFrame:
    """Events whose balance change differs between the SQL rules and the typed rules.

    ``sql_change`` is the sum of the event's ledger legs (0 without legs), computed from the
    record itself so no join with the ledger is needed. ``typed_change`` applies the typed rule
    with the account as id, and is NULL when the typed model rejects the event (NULL account or
    timestamp, neither struct, or a struct with a NULL amount or atm); NULL always differs.
    """
    w, d = F.col("withdrawn"), F.col("deposit")
    w_leg = F.when(w.isNotNull() & (w["amount"] < 0), -F.abs(w["amount"]))
    d_leg = F.when(d.isNotNull() & (d["amount"] > 0), F.abs(d["amount"]))
    sql_change = F.coalesce(w_leg, F.lit(0)) + F.coalesce(d_leg, F.lit(0))

    def struct_ok(s):
        return s.isNull() | (s["amount"].isNotNull() & s["atm"].isNotNull())

    accepted = (F.col("account").isNotNull() & F.col("timestamp").isNotNull()
                & (w.isNotNull() | d.isNotNull()) & struct_ok(w) & struct_ok(d))
    typed = F.when(accepted, typed_change(w, d))
    rows = events.select("partition", "offset", "account", sql_change.cast("bigint").alias("sql_change"),
                         typed.alias("typed_change"))
    return rows.filter(~F.col("sql_change").eqNullSafe(F.col("typed_change")))


RETRY_WINDOW_MS = 60_000


def producer_retries(log: DataFrame, window_ms: int = RETRY_WINDOW_MS,
                     bucket_ms: int = 3_600_000) -> DataFrame:
    """Records that repeat the key and value of an earlier record within ``window_ms``.

    A producer that retries a send writes the same key and value again under a new offset;
    unlike a landing copy it is a record of its own and counts everywhere. This report finds
    them: for each record with a value, the previous record with the same key (NULL keys
    compare equal) and the same value text, in record time, partition and offset order. The
    previous record is looked up per hour bucket with a carry across buckets, so a value that
    repeats very often is not sorted in one task. Input must be free of landing copies.
    """
    rows = log.filter(F.col("value").isNotNull()).select(
        "partition", "offset", "record_time", "key", "value",
        F.coalesce(F.col("key"), F.lit("")).alias("_key"), F.col("key").isNull().alias("_null_key"))
    ms = F.unix_millis("record_time")
    paired = with_previous(rows, ["_key", "_null_key", "value"], ["record_time", "partition", "offset"],
                           ["partition", "offset", "record_time"],
                           ((ms - F.pmod(ms, F.lit(bucket_ms))) / F.lit(bucket_ms)).cast("long"))
    gap = F.unix_millis("record_time") - F.unix_millis("prev_record_time")
    return (paired.filter(F.col("prev_offset").isNotNull())
            .withColumn("gap_ms", gap)
            .filter(F.col("gap_ms") <= window_ms)
            .select("partition", "offset", "record_time", "key", "prev_partition", "prev_offset",
                    "gap_ms"))
