"""Jobs that write datasets: keyed logs, quarantines, compacted changelogs, versioned tables.

Every job takes ``(spark, tables_dir)`` and an optional ``out_dir``; without one it writes under
a fresh folder inside ``spark.checkpoint.dir``. Outputs are written once for each state of the
input logs (see ``outputs.write_once``), so a job that stops part-way is restarted by running it
again with the same ``out_dir``: finished datasets are kept as they are and the rest are written.
Once a log has grown, the same call brings every output up to date. The return value is read back
from the written data.
"""

from __future__ import annotations

import hashlib
import json
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import balances, decode, forecast, ledger, tables, typed
from ledgerflow.operators.decode import ATM_EVENT_COLUMNS, decode_account_state
from ledgerflow.plans import inputs
from ledgerflow.plans.outputs import (
    commit_version,
    latest_version,
    read_committed,
    read_version,
    write_keyed_log,
    write_once,
)
from ledgerflow.session import new_run_dir
from ledgerflow.sources.logs import LOG_ORDER, distinct_records, log_extent, read_log, utc_instant

LOG_PARTITIONS = 6


class Outputs(NamedTuple):
    """The output folder of one job run and the input it is made from."""

    spark: SparkSession
    folder: str
    source: str | None

    def write(self, df: DataFrame, name: str) -> DataFrame:
        write_once(self.spark, df, f"{self.folder}/{name}", source=self.source)
        return self.read(name)

    def write_log(self, df: DataFrame, name: str, key: Column, value: Column, **layout) -> DataFrame:
        write_keyed_log(self.spark, df, f"{self.folder}/{name}", key, value, source=self.source, **layout)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return read_committed(self.spark, f"{self.folder}/{name}")

    def table(self, name: str) -> str:
        """Folder of a versioned table that is built up from this input alone."""
        return f"{self.folder}/{name}/{hashlib.sha1((self.source or '').encode()).hexdigest()[:12]}"


def _out(spark: SparkSession, out_dir: str | None, job: str, tables_dir: str, *logs: str) -> Outputs:
    if not out_dir:
        return Outputs(spark, new_run_dir(spark, job), None)
    source = "; ".join(f"{name} {log_extent(spark, tables_dir, name)}" for name in logs)
    return Outputs(spark, out_dir.rstrip("/"), source)


def _json(*cols: Column | str, keep_nulls: bool = True) -> Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false" if keep_nulls else "true"})


# ---------------------------------------------------------------------------------------------
# Raw logs


def dedupe_replayed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ATM event log without landing copies and return it."""
    out = _out(spark, out_dir, "dedupe_replayed_records", tables_dir, inputs.ATM_EVENTS)
    log = read_log(spark, tables_dir, inputs.ATM_EVENTS)
    return out.write(distinct_records(log), "atm_event_log")


def _compact(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out = _out(spark, out_dir, f"compact_{name}", tables_dir, name)
    return out.write(tables.compact_changelog(read_log(spark, tables_dir, name)), name).select(
        "partition", "offset", "record_time", "key", "value")


def compact_atm_changelog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ATM master changelog compacted to each key's last record, and return it."""
    return _compact(spark, tables_dir, inputs.ATM_STATE, out_dir)


def compact_account_state_log(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the account state changelog compacted to each key's last record, and return it."""
    return _compact(spark, tables_dir, inputs.ACCOUNT_STATE, out_dir)


# ---------------------------------------------------------------------------------------------
# SQL profile: decode, quarantine, split, ledger, balances, re-key


def _stage_events(spark: SparkSession, tables_dir: str, out: Outputs) -> DataFrame:
    """Decode and de-duplicate the ATM event log once and keep it as a typed table.

    The raw text is kept only for records that do not decode, which go to the quarantine; all
    later stages read this table's columns instead of parsing JSON again.
    """
    return out.write(distinct_records(decode.stage_atm_events(read_log(spark, tables_dir, inputs.ATM_EVENTS))), "decoded")


def _write_quarantine(spark: SparkSession, staged: DataFrame, out: Outputs) -> DataFrame:
    bad = staged.filter(F.col("status").isNotNull()).select(
        "partition", "offset", "record_time", "key", "value", F.col("status").alias("reason"))
    return out.write(bad, "quarantine")


def _events(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("status").isNull()).select(*ATM_EVENT_COLUMNS)


def decode_atm_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the ATM event log into a typed table and a quarantine (reason null_value or
    not_json); return the decoded rows."""
    out = _out(spark, out_dir, "decode_atm_events", tables_dir, inputs.ATM_EVENTS)
    staged = _stage_events(spark, tables_dir, out)
    _write_quarantine(spark, staged, out)
    return _events(staged)


def _split_logs(spark: SparkSession, events: DataFrame, out: Outputs, partitions: int) -> DataFrame:
    """Write the withdrawals and deposits logs (one pass, one folder per branch)."""
    split = ledger.split_atm_events(events)
    value = F.when(F.col("branch") == "withdrawn",
                   _json("account", "timestamp", F.struct("amount", "atm").alias("withdrawn"))
                   ).otherwise(_json("account", "timestamp", F.struct("amount", "atm").alias("deposit")))
    return out.write_log(split, "split", F.col("key"), value,
                         order=["partition", "offset"], partitions=partitions,
                         carry=["account", "timestamp", "amount", "atm"], split_by=["branch"])


def _ledger_log(spark: SparkSession, legs: DataFrame, out: Outputs, partitions: int) -> DataFrame:
    value = _json("account", "timestamp", "amount", "atm", "transaction")
    return out.write_log(legs, "ledger", F.col("key"), value,
                         order=ledger.LEG_ORDER, partitions=partitions,
                         carry=[c for c in ledger.LEDGER_COLUMNS if c != "key"])


def _by_atm_log(spark: SparkSession, events: DataFrame, out: Outputs, partitions: int) -> DataFrame:
    rekeyed = ledger.rekey_by_atm(events).withColumn("key", F.col("old_key"))
    value = _json("key", "account", "timestamp", "withdrawn", "deposit")
    return out.write_log(rekeyed, "by_atm", F.col("atm_key"), value,
                         order=["partition", "offset"], partitions=partitions,
                         carry=["partition", "offset", "atm_key", "old_key", "account", "timestamp",
                                "withdrawn", "deposit"])


def _balance_table(spark: SparkSession, legs: DataFrame, out: Outputs, partitions: int) -> DataFrame:
    saldo = balances.account_balances(legs.select("account", "amount"))
    return out.write_log(saldo, "balances", F.col("account"), _json("saldo"),
                         order=["account"], partitions=partitions, carry=["account", "saldo"])


def split_atm_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Write the withdrawals and deposits logs keyed by record key; return their rows."""
    out = _out(spark, out_dir, "split_atm_events", tables_dir, inputs.ATM_EVENTS)
    written = _split_logs(spark, _events(_stage_events(spark, tables_dir, out)), out, partitions)
    return written.select("branch", "partition", "offset", "key", "account", "timestamp", "amount", "atm")


def atm_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Write the ledger log keyed by source key; return its legs."""
    out = _out(spark, out_dir, "atm_ledger", tables_dir, inputs.ATM_EVENTS)
    legs = ledger.atm_ledger(_events(_stage_events(spark, tables_dir, out)))
    return _ledger_log(spark, legs, out, partitions).select(*ledger.LEDGER_COLUMNS)


def rekey_by_atm(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Write the events-by-ATM log keyed by the raw ATM id; return its rows."""
    out = _out(spark, out_dir, "rekey_by_atm", tables_dir, inputs.ATM_EVENTS)
    written = _by_atm_log(spark, _events(_stage_events(spark, tables_dir, out)), out, partitions)
    return written.select("partition", "offset", "atm_key", "old_key", "account", "timestamp",
                          "withdrawn", "deposit")


def sql_event_flow(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   partitions: int = LOG_PARTITIONS) -> DataFrame:
    """The whole SQL flow as one job: decode (with quarantine), split into withdrawals and
    deposits logs, merge into the ledger log, write the balance table keyed by account and the
    events-by-ATM log. Returns the balance table read back.

    The log is parsed and de-duplicated once into a typed table; every other output reads that
    table, so the JSON is never parsed twice and landing copies count once everywhere.
    """
    out = _out(spark, out_dir, "sql_event_flow", tables_dir, inputs.ATM_EVENTS)
    staged = _stage_events(spark, tables_dir, out)
    _write_quarantine(spark, staged, out)
    events = _events(staged)
    _split_logs(spark, events, out, partitions)
    legs = _ledger_log(spark, ledger.atm_ledger(events), out, partitions)
    _by_atm_log(spark, events, out, partitions)
    return _balance_table(spark, legs, out, partitions).select("account", "saldo")


def partition_by_key(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Write the ledger into ``partitions`` output partitions, each key in one partition and
    each partition in record order; return every leg with its output partition."""
    out = _out(spark, out_dir, "partition_by_key", tables_dir, inputs.ATM_EVENTS)
    written = _ledger_log(spark, inputs.legs(spark, tables_dir), out, partitions)
    return written.select("partition", "offset", "leg", "key", "out_partition")


def validate_ledger_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the ledger log, write invalid rows to a quarantine with their reason, and return
    the verdict for every record."""
    out = _out(spark, out_dir, "validate_ledger_log", tables_dir, inputs.LEDGER_LOG)
    checked = distinct_records(decode.validate_ledger_log(read_log(spark, tables_dir, inputs.LEDGER_LOG)))
    checked = out.write(checked, "checked")
    out.write(checked.filter(~F.col("valid")), "quarantine")
    return checked.select("partition", "offset", "account", "valid", "reason")


# ---------------------------------------------------------------------------------------------
# Typed profile


def _stage_typed(spark: SparkSession, tables_dir: str, out: Outputs) -> DataFrame:
    checked = distinct_records(decode.validate_typed_events(read_log(spark, tables_dir, inputs.TYPED_EVENTS)))
    return out.write(checked, "checked")


def validate_typed_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate typed events, write rejected records to a quarantine with their reason, and
    return the verdict for every record."""
    out = _out(spark, out_dir, "validate_typed_events", tables_dir, inputs.TYPED_EVENTS)
    checked = _stage_typed(spark, tables_dir, out)
    out.write(checked.filter(~F.col("valid")), "quarantine")
    return checked.select("partition", "offset", "key", "valid", "reason")


def rekey_by_atm_typed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Write accepted typed events to an events-by-ATM log keyed by the raw ATM id."""
    out = _out(spark, out_dir, "rekey_by_atm_typed", tables_dir, inputs.TYPED_EVENTS)
    accepted = _stage_typed(spark, tables_dir, out).filter("valid")
    return _typed_by_atm(spark, accepted, out, partitions)


def _typed_by_atm(spark: SparkSession, accepted: DataFrame, out: Outputs, partitions: int) -> DataFrame:
    rekeyed = ledger.rekey_by_atm_typed(accepted)
    value = _json("id", "timestamp", "withdrawn", "deposit", keep_nulls=False)
    return out.write_log(rekeyed, "by_atm", F.col("key"), value,
                         order=["partition", "offset"], partitions=partitions,
                         carry=["partition", "offset", "id", "timestamp", "withdrawn", "deposit"]).select(
        "partition", "offset", "key", "id", "timestamp", "withdrawn", "deposit")


def current_account_state(original: DataFrame, appended: DataFrame) -> DataFrame:
    """Current state per key over the stored account state log followed by appended records.

    ``original`` is the decoded state log; ``appended`` holds ``record_time, key, id, saldo``
    records written by the typed application. Appended records come after every stored one.
    Stored records are read with the typed model, as the application reads them: tombstones and
    objects with a string id and an integer saldo; other records are skipped.
    """
    old = original.filter(F.col("is_null") | (F.col("is_object") & F.col("id").isNotNull()
                                              & F.col("saldo").isNotNull()))
    old = old.select("key", "record_time", F.lit(0).alias("segment"), "partition", "offset",
                     "is_null", "id", "saldo")
    new = appended.select("key", "record_time", F.lit(1).alias("segment"), "partition", "offset",
                          F.lit(False).alias("is_null"), "id", "saldo")
    latest = tables.latest_per_key(old.unionByName(new), "key", ["is_null", "id", "saldo"],
                                   order=["segment", "record_time", "partition", "offset"])
    return latest.filter(~F.col("is_null")).select("key", "id", "saldo")


def typed_event_app(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    partitions: int = LOG_PARTITIONS) -> DataFrame:
    """The whole typed application as one job.

    Validates typed events (rejected ones and events without a key go to a quarantine with a
    reason), keeps running balances per record key starting from the stored account state,
    appends one state record per accepted event to the account state (keyed by key, value
    ``{"id", "saldo"}``), and writes accepted events to the events-by-ATM log. Returns the
    appended state records. Every output is written once, so running the job again after a stop
    neither loses an event nor applies one twice.
    """
    out = _out(spark, out_dir, "typed_event_app", tables_dir, inputs.TYPED_EVENTS, inputs.ACCOUNT_STATE)
    checked = _stage_typed(spark, tables_dir, out)
    quarantine = checked.filter(~F.col("valid") | F.col("key").isNull()).withColumn(
        "reason", F.coalesce(F.col("reason"), F.lit("null_key")))
    out.write(quarantine, "quarantine")

    accepted = checked.filter("valid")
    stored = tables.stored_account_state(inputs.account_state(spark, tables_dir))
    running = typed.typed_running_balance(accepted, start=typed.opening_balances(stored))
    state = out.write_log(running, "account_state", F.col("key"),
                          _json("id", "saldo", keep_nulls=False), order=LOG_ORDER,
                          partitions=partitions, carry=["partition", "offset", "record_time", "id", "saldo"])
    _typed_by_atm(spark, accepted, out, partitions)
    return state.select(*typed.RUNNING_COLUMNS)


def typed_app_final_state(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Current account state after ``typed_event_app`` wrote into ``out_dir``."""
    appended = read_committed(spark, f"{out_dir.rstrip('/')}/account_state")
    original = distinct_records(decode_account_state(read_log(spark, tables_dir, inputs.ACCOUNT_STATE)))
    return current_account_state(original, appended)


# ---------------------------------------------------------------------------------------------
# Versioned tables: merges and upserts


def merge_into_balances(spark: SparkSession, table_dir: str, legs: DataFrame, batch_id: str) -> DataFrame:
    """Merge the legs of batch ``batch_id`` into the stored balance table at ``table_dir``.

    Existing accounts add the batch's sum, new accounts are inserted. A batch already merged is
    recognised by its id and changes nothing. Only the batch is aggregated; the stored table is
    joined once on account (unique on both sides, so no key is hot).
    """
    head = latest_version(spark, table_dir)
    if head is not None and batch_id in (head.batches or []):
        return read_version(spark, table_dir)
    delta = balances.account_balances(legs).withColumnRenamed("saldo", "delta")
    if head is None:
        merged = delta.withColumnRenamed("delta", "saldo")
        batches = [batch_id]
    else:
        current = read_version(spark, table_dir)
        merged = (current.join(delta, "account", "full_outer")
                  .select("account", (F.coalesce("saldo", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                          .alias("saldo")))
        batches = [*head.batches, batch_id]
    return commit_version(spark, table_dir, merged, batches)


def merge_new_legs(spark: SparkSession, tables_dir: str, table_dir: str, until: Column | None = None) -> DataFrame:
    """Merge the legs beyond the last merged offset of each log partition into the balance table.

    A log partition grows at its end, so an offset says for each how far it has been merged, and
    the bounds reach the scan: neither merged records nor late copies of them are read again. Each
    merge is named after the offsets it reaches. With ``until``, only records stored earlier count.
    """
    head = latest_version(spark, table_dir)
    merged = json.loads(head.batches[-1]) if head else {}
    log = read_log(spark, tables_dir, inputs.ATM_EVENTS)
    beyond = ~F.col("partition").isin(*map(int, merged)) if merged else F.lit(True)
    for partition, offset in merged.items():
        beyond |= (F.col("partition") == int(partition)) & (F.col("offset") > offset)
    beyond = beyond if until is None else beyond & (F.col("record_time") < until)
    ends = {str(r[0]): r[1] for r in log.where(beyond).groupBy("partition").agg(F.max("offset")).collect()}
    if head and not ends:
        return read_version(spark, table_dir)
    # records that land after the ends were read are left to the next merge
    found = F.lit(False)
    for partition, offset in ends.items():
        found |= (F.col("partition") == int(partition)) & (F.col("offset") <= offset)
    legs = ledger.atm_ledger(decode.decode_atm_events(log.where(beyond & found)))
    legs = distinct_records(legs.select(*ledger.LEG_ID, "account", "amount"), ledger.LEG_ID)
    return merge_into_balances(spark, table_dir, legs, json.dumps(merged | ends, sort_keys=True))


def merge_daily_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         cutoff: str = "2026-03-20T00:00:00Z") -> DataFrame:
    """Bring a stored balance table up to date: first to ``cutoff``, then to the end of the log.

    Each call with the same ``out_dir`` reads only what the log gained since the last one, whatever
    the cutoffs were.
    """
    table = f"{(out_dir or new_run_dir(spark, 'merge_daily_balances')).rstrip('/')}/balances"
    merge_new_legs(spark, tables_dir, table, utc_instant(cutoff))
    return merge_new_legs(spark, tables_dir, table).select("account", "saldo")


def upsert_into_master(spark: SparkSession, table_dir: str, changes: DataFrame, batch_id: str) -> DataFrame:
    """Apply decoded ATM master changes (objects upsert, tombstones delete) to the stored
    master table at ``table_dir``; a batch already applied changes nothing."""
    head = latest_version(spark, table_dir)
    if head is not None and batch_id in (head.batches or []):
        return read_version(spark, table_dir)
    current = read_version(spark, table_dir)
    usable = changes.filter(F.col("is_null") | F.col("is_object"))
    updated = tables.upsert(current, usable, "id", tables.MASTER_COLUMNS)
    return commit_version(spark, table_dir, updated, [*head.batches, batch_id])


def upsert_atm_master(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      cutoff: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """Store the ATM master table as of ``cutoff``, then upsert every later changelog record
    into it (twice: the second application is recognised and changes nothing)."""
    out = _out(spark, out_dir, "upsert_atm_master", tables_dir, inputs.ATM_STATE)
    table = out.table("atm_master")
    state = inputs.atm_state(spark, tables_dir)
    at = utc_instant(cutoff)
    if latest_version(spark, table) is None:
        commit_version(spark, table, tables.atm_master_current(state, at), [f"as of {cutoff}"])
    later = state.filter(F.col("record_time") > at)
    upsert_into_master(spark, table, later, f"after {cutoff}")
    return upsert_into_master(spark, table, later, f"after {cutoff}").select(
        "id", *tables.MASTER_COLUMNS)


def atm_cash_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None, start: str = "2026-03-23") -> DataFrame:
    """Write each ATM's withdrawals per day; return the cash it should need on the seven UTC days
    from ``start``, next to what was then withdrawn."""
    out = _out(spark, out_dir, "atm_cash_forecast", tables_dir, inputs.ATM_EVENTS)
    legs = inputs.legs(spark, tables_dir, ["record_time", "atm", "amount", "transaction"])
    return forecast.cash_forecast(out.write(forecast.daily_withdrawals(legs), "daily_withdrawals"), date.fromisoformat(start))
