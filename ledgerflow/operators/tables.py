"""Changelogs turned into tables: latest version per key, versions as of an instant, validity
intervals, compaction and keyed upserts.

A changelog holds keyed records; a NULL value is a tombstone that deletes its key. The latest
version per key is found with ``max_by`` over the record order in a partially aggregated
``groupBy``, so no key's versions are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.logs import LOG_ORDER

MASTER_COLUMNS = ["zip", "city", "latitude", "longitude"]


def latest_per_key(df: DataFrame, key: str, payload: list[str],
                   order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the ``payload`` columns of its latest row by ``order``."""
    order = order or LOG_ORDER
    latest = F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def _before(as_of: Column | None) -> Column:
    return F.lit(True) if as_of is None else (F.col("record_time") <= as_of)


# ---------------------------------------------------------------------------------------------
# ATM master data


def _master_usable(state: DataFrame) -> DataFrame:
    """Records that take part in the table: tombstones and JSON objects."""
    return state.filter(F.col("is_null") | F.col("is_object"))


def atm_master_current(state: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Current ATM master table (or as of ``as_of``): the latest usable record per key, removed
    ATMs dropped. ``id`` is the key unchanged; fields are the payload's, NULL when missing."""
    usable = _master_usable(state).filter(_before(as_of))
    latest = latest_per_key(usable, "key", ["is_null", *MASTER_COLUMNS])
    return latest.filter(~F.col("is_null")).select(F.col("key").alias("id"), *MASTER_COLUMNS)


def atm_master_spans(state: DataFrame) -> DataFrame:
    """Usable records with the span in which each held: from its record time (``valid_from``) to
    that of the key's next record, open for the last one. Removals have spans too."""
    nxt = Window.partitionBy("key").orderBy(*LOG_ORDER)
    return (_master_usable(state).withColumn("valid_to", F.lead("record_time").over(nxt))
            .withColumnsRenamed({"key": "id", "record_time": "valid_from"}))


def atm_master_history(state: DataFrame) -> DataFrame:
    """Validity interval of every ATM master version: from its record time to the record time
    of the key's next record (a removal included), open for the last one."""
    return atm_master_spans(state).filter(~F.col("is_null")).select("id", "valid_from", "valid_to", *MASTER_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Account state


def account_state_current(state: DataFrame) -> DataFrame:
    """Current account state: latest record per key among tombstones and objects with an
    integer saldo; closed accounts (latest tombstone) are absent."""
    usable = state.filter(F.col("is_null") | (F.col("is_object") & F.col("saldo").isNotNull()))
    latest = latest_per_key(usable, "key", ["is_null", "id", "saldo"])
    return latest.filter(~F.col("is_null")).select("key", "id", "saldo")


def stored_account_state(state: DataFrame) -> DataFrame:
    """Stored typed state per key: the latest record among tombstones and objects with a string
    id and an integer saldo. ``closed`` is true for a latest tombstone. Columns: key, id, saldo,
    closed."""
    usable = state.filter(F.col("is_null") | (F.col("is_object") & F.col("id").isNotNull()
                                              & F.col("saldo").isNotNull()))
    latest = latest_per_key(usable, "key", ["is_null", "id", "saldo"])
    return latest.select("key", "id", "saldo", F.col("is_null").alias("closed"))


# ---------------------------------------------------------------------------------------------
# Compaction and upserts


def compact_changelog(log: DataFrame) -> DataFrame:
    """The envelope of each key's latest record, tombstones and undecodable values included."""
    return latest_per_key(log, "key", ["partition", "offset", "record_time", "value"]).select(
        "partition", "offset", "record_time", "key", "value")


def upsert(table: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Apply keyed changes to ``table``: each key's latest change replaces its row, a tombstone
    (``is_null``) deletes it. ``changes`` holds ``key, is_null, columns...`` and the record order.

    Re-applying the same changes yields the same table, because a key's result depends only on
    its latest change.
    """
    latest = latest_per_key(changes, "key", ["is_null", *columns])
    kept = table.join(latest.select(F.col("key").alias(key)), key, "left_anti")
    replaced = latest.filter(~F.col("is_null")).select(F.col("key").alias(key), *columns)
    return kept.select(key, *columns).unionByName(replaced)
