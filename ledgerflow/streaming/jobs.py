"""Streaming jobs over landed log folders.

Each ``start_*`` function starts a Structured Streaming query and returns it; ``trigger`` is
``{"availableNow": True}`` by default (process what has landed, then stop) and can be
``{"processingTime": "1 minute"}`` for a continuously running job. Every query has a durable
checkpoint, so stopping and starting it again resumes where it left off. Sinks are exactly-once:

* the file sink records each micro-batch in its own log and ignores a batch it already holds;
* ``foreachBatch`` sinks write each batch once into a folder named after the batch id (see
  ``plans.outputs.write_once``), so a re-executed batch finds its output already committed.

The ``read_*`` functions read the results back as batch DataFrames.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import activity, decode, enrich, ledger, tables, typed
from ledgerflow.plans.outputs import (
    commit_version,
    committed_attempt,
    committed_paths,
    latest_version,
    read_committed,
    read_committed_many,
    read_version,
    write_once,
)
from ledgerflow.sources.logs import LOG_ORDER
from ledgerflow.streaming.sources import distinct_records_stream, read_log_stream
from ledgerflow.streaming.state import running_total_stream

AVAILABLE_NOW = {"availableNow": True}

LEDGER_SCHEMA = ("partition int, offset bigint, leg int, record_time timestamp, key string, "
                 "account string, timestamp bigint, amount bigint, atm string, transaction string")


# Each state partition costs a fraction of a second in every micro-batch, however few rows it gets.
STATE_PARTITIONS_PER_CORE = 3


def _start(spark: SparkSession, writer, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Start a query whose state has a few partitions for each core, or the session's number if that is less.

    The number is fixed by the checkpoint, so a restart keeps it. The session's own setting stays."""
    setting = "spark.sql.shuffle.partitions"
    partitions = spark.conf.get(setting)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(min(int(partitions), STATE_PARTITIONS_PER_CORE * cores)))
    try:
        return (writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or AVAILABLE_NOW)).start())
    finally:
        spark.conf.set(setting, partitions)


def ledger_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                  account: str | None = None) -> DataFrame:
    """Ledger legs derived from a streamed ATM event log, landing copies removed.

    With ``account`` only its legs are kept, before any state is touched.
    """
    log = read_log_stream(spark, source_dir, max_files_per_trigger)
    legs = ledger.atm_ledger(decode.decode_atm_events(log))
    if account is not None:
        legs = legs.filter(F.col("account") == F.lit(account))
    return distinct_records_stream(legs, ledger.LEG_ID)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def _write_batch(batch: DataFrame, folder: str) -> None:
    """Write one micro-batch once. A re-executed batch whose output is already committed is
    still run to the end (through the no-op sink), because stateful queries verify that every
    partition of a batch was processed before they commit its state."""
    s = batch.sparkSession
    if committed_attempt(s, folder):
        batch.write.format("noop").mode("overwrite").save()
    else:
        write_once(s, batch, folder)


# ---------------------------------------------------------------------------------------------
# Ledger output


def start_ledger_sink(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append the ledger derived from the event stream to a Parquet ledger output."""
    legs = ledger_stream(spark, source_dir, max_files_per_trigger).select(*ledger.LEDGER_COLUMNS)
    writer = legs.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(spark, writer, checkpoint_dir, trigger)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger output: only files of committed micro-batches are visible."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(out_dir)


def start_changes_limit(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        limit: int = 10, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """A push subscription on the ledger that delivers at most ``limit`` rows.

    By default it ends with what has landed. With a continuous trigger it waits for more records
    until ``stop_when_delivered`` ends it."""
    legs = ledger_stream(spark, source_dir, max_files_per_trigger).select(*ledger.LEDGER_COLUMNS)
    writer = legs.limit(limit).writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(spark, writer, checkpoint_dir, trigger)


def stop_when_delivered(query: StreamingQuery, spark: SparkSession, out_dir: str, rows: int,
                        poll_seconds: float = 1.0, max_wait_seconds: float | None = None) -> int:
    """End a subscription once its file output holds ``rows`` committed rows.

    Polls the output between micro-batches and stops the query when enough rows have been
    delivered, or when it ends by itself (an ``availableNow`` trigger), or after
    ``max_wait_seconds``. Returns the number of rows delivered.
    """
    started = time.monotonic()
    delivered = 0
    while True:
        finished = query.awaitTermination(poll_seconds)
        delivered = read_ledger(spark, out_dir).count() if _has_output(spark, out_dir) else 0
        timed_out = max_wait_seconds is not None and time.monotonic() - started > max_wait_seconds
        if finished or delivered >= rows or timed_out:
            if query.isActive:
                query.stop()
            return delivered


def _has_output(spark: SparkSession, out_dir: str) -> bool:
    try:
        spark.read.schema(LEDGER_SCHEMA).parquet(out_dir).limit(1).count()
    except AnalysisException:
        return False
    return True


# ---------------------------------------------------------------------------------------------
# Balances


BALANCE_CHANGES_SCHEMA = "account string, saldo bigint, batch_id bigint"


def start_balance_table(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Maintain account balances over the event stream and write, after each micro-batch, the
    balances that changed as changelog records keyed by account and versioned by batch id.

    The aggregate is Spark's streaming sum in update mode: partial sums per task, one state row
    per account. No watermark limits it, so a late event still counts.
    """
    legs = ledger_stream(spark, source_dir, max_files_per_trigger)
    totals = (legs.filter(F.col("account").isNotNull()).groupBy("account")
              .agg(F.sum("amount").alias("saldo")))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        _write_batch(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                     _batch_folder(f"{table_dir}/changelog", batch_id))

    writer = totals.writeStream.outputMode("update").foreachBatch(write_changes)
    return _start(spark, writer, checkpoint_dir, trigger)


def _batch_of(path: str) -> int:
    return int(path.rsplit("batch=", 1)[1].split("/", 1)[0])


def read_balance_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Changelog records ``account, saldo, batch_id`` not yet folded into the newest snapshot,
    plus that snapshot itself (its rows carry the batch of each account's version)."""
    snapshots = committed_paths(spark, f"{table_dir}/snapshot/batch=*")
    upto = max((_batch_of(p) for p in snapshots), default=-1)
    paths = [p for p in committed_paths(spark, f"{table_dir}/changelog/batch=*") if _batch_of(p) > upto]
    if snapshots:
        paths.append(max(snapshots, key=_batch_of))
    if not paths:
        return spark.createDataFrame([], BALANCE_CHANGES_SCHEMA)
    return spark.read.schema(BALANCE_CHANGES_SCHEMA).parquet(*paths)


def read_balance_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The balance table read back from its changelog: the latest version per account."""
    return tables.latest_per_key(read_balance_changelog(spark, table_dir), "account", ["saldo"],
                                 order=["batch_id"])


def snapshot_balance_table(spark: SparkSession, table_dir: str) -> int:
    """Fold the changelog into a snapshot of the table as of the newest committed batch.

    Later reads start from the newest snapshot and only add the batches after it, so reading
    the table stays proportional to the number of accounts, not to the length of the run. The
    stream keeps running meanwhile; a snapshot covers only batches already committed. Returns
    the batch the snapshot reaches, or -1 when there is nothing to fold.
    """
    rows = read_balance_changelog(spark, table_dir)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    latest = tables.latest_per_key(rows.filter(F.col("batch_id") <= upto), "account",
                                   ["saldo", "batch_id"], order=["batch_id"])
    write_once(spark, latest, f"{table_dir}/snapshot/batch={upto:012d}")
    return int(upto)


SUBSCRIPTION_SCHEMA = "partition int, offset bigint, leg int, account string, saldo bigint"


def start_account_subscription(spark: SparkSession, source_dir: str, out_dir: str,
                               checkpoint_dir: str, account: str,
                               max_files_per_trigger: int | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Every balance of ``account`` after each of its legs, delivered as the stream advances.

    Legs of other accounts are filtered out before any state is touched; the account's running
    balance lives in streaming state, so several legs in one micro-batch each get their own row.
    """
    legs = (ledger_stream(spark, source_dir, max_files_per_trigger, account)
            .select(*ledger.LEG_ID, "record_time", "account", "amount"))
    rows = running_total_stream(legs, "account", ledger.LEG_ORDER, "amount", "saldo",
                                ["partition", "offset", "leg", "account", "saldo"],
                                SUBSCRIPTION_SCHEMA)
    writer = rows.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(spark, writer, checkpoint_dir, trigger)


# ---------------------------------------------------------------------------------------------
# Typed running balances


TYPED_SCHEMA = "partition int, offset bigint, key string, id string, saldo bigint"


def start_typed_balances(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Typed running balances per record key, kept in durable state, one row per accepted event
    with a key, appended to a Parquet output."""
    log = read_log_stream(spark, source_dir, max_files_per_trigger)
    accepted = (decode.validate_typed_events(log).filter(F.col("valid") & F.col("key").isNotNull())
                .select("partition", "offset", "record_time", "key", "id",
                        typed.typed_change().alias("change")))
    accepted = distinct_records_stream(accepted, ["partition", "offset"])
    rows = running_total_stream(accepted, "key", LOG_ORDER, "change", "saldo",
                                ["partition", "offset", "key", "id", "saldo"], TYPED_SCHEMA)
    writer = rows.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(spark, writer, checkpoint_dir, trigger)


def read_parquet_output(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(out_dir)


FEEDBACK_SCHEMA = "partition int, offset bigint, record_time timestamp, key string, id string, saldo bigint, batch_id bigint"


def start_typed_balances_with_feedback(spark: SparkSession, source_dir: str, state_log: DataFrame,
                                       out_dir: str, checkpoint_dir: str,
                                       max_files_per_trigger: int | None = None,
                                       trigger: dict | None = None) -> StreamingQuery:
    """Typed balances the way an application that reads its own output computes them.

    For each micro-batch the balance table is read back as it stood after the previous batch.
    Every event of the batch adds its change to that read-back balance; events of one key within
    a batch do not see each other, so the last one wins and the others' changes are lost, as when
    updates race a round trip through the log. ``state_log`` is the decoded account state log,
    which gives the table before the first batch.

    Each batch writes its rows and then a new version of the compacted balance table (one row
    per key), so a batch reads one table version, not the whole output history. A version names
    the batch it includes; a re-executed batch finds its version and changes nothing.
    """
    log = read_log_stream(spark, source_dir, max_files_per_trigger)
    accepted = (decode.validate_typed_events(log).filter(F.col("valid") & F.col("key").isNotNull())
                .select("partition", "offset", "record_time", "key", "id",
                        typed.typed_change().alias("change")))
    accepted = distinct_records_stream(accepted, ["partition", "offset"])
    opening = typed.opening_balances(tables.stored_account_state(state_log)).select(
        "key", F.col("start").alias("saldo"))
    table_dir = f"{out_dir}/table"

    def apply_batch(events: DataFrame, batch_id: int) -> None:
        s = events.sparkSession
        head = latest_version(s, table_dir)
        if head is not None and int(head.batches[0]) >= batch_id:
            events.write.format("noop").mode("overwrite").save()
            return
        table = read_version(s, table_dir) if head is not None else opening
        rows = (events.join(table.withColumnRenamed("saldo", "base"), "key", "left")
                .select("partition", "offset", "record_time", "key", "id",
                        (F.coalesce("base", F.lit(0)) + F.col("change")).alias("saldo"),
                        F.lit(batch_id).cast("bigint").alias("batch_id")))
        _write_batch(rows, _batch_folder(f"{out_dir}/rows", batch_id))
        written = read_committed(s, _batch_folder(f"{out_dir}/rows", batch_id))
        last = tables.latest_per_key(written, "key", ["saldo"], order=LOG_ORDER)
        updated = (table.join(last.withColumnRenamed("saldo", "new"), "key", "full_outer")
                   .select("key", F.coalesce("new", "saldo").alias("saldo")))
        commit_version(s, table_dir, updated, [str(batch_id)])

    writer = accepted.writeStream.foreachBatch(apply_batch)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_feedback_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed_many(spark, f"{out_dir}/rows/batch=*", FEEDBACK_SCHEMA)


def subscribe_ledger(spark: SparkSession, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of every new leg appended to a ledger output (see ``start_ledger_sink``).

    The file source reads the sink's own log, so only legs of committed micro-batches are
    delivered, each once.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(out_dir)


# ---------------------------------------------------------------------------------------------
# Windows and enrichment


ALERT_SCHEMA = ("account string, window_start timestamp, window_end timestamp, movements bigint, "
                "total bigint, batch_id bigint")


def start_velocity_alerts(spark: SparkSession, source_dir: str, alerts_dir: str, checkpoint_dir: str,
                          watermark: str = "24 hours", size: str = activity.WINDOW_SIZE,
                          min_movements: int = activity.MIN_MOVEMENTS,
                          min_total: int = activity.MIN_TOTAL,
                          max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Velocity alerts over the ledger stream. The watermark on record time bounds the window
    state; legs later than it are dropped. Gross totals only grow, so an alert once raised
    stays raised; each micro-batch writes the alerts it raised or updated."""
    legs = ledger_stream(spark, source_dir, max_files_per_trigger).withWatermark("record_time", watermark)
    alerts = activity.velocity_alerts(activity.windowed_activity(legs, size, gross=True),
                                      min_movements, min_total)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                     _batch_folder(alerts_dir, batch_id))

    writer = alerts.writeStream.outputMode("update").foreachBatch(write_alerts)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_velocity_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Current alerts: the latest version of each account and window."""
    rows = read_committed_many(spark, f"{alerts_dir}/batch=*", ALERT_SCHEMA)
    latest = tables.latest_per_key(rows.withColumn("k", F.struct("account", "window_start")), "k",
                                   ["account", "window_start", "window_end", "movements", "total"],
                                   order=["batch_id"])
    return latest.drop("k")


ENRICHED_SCHEMA = ("partition int, offset bigint, leg int, account string, amount bigint, "
                   "transaction string, atm string, city string")


def start_enriched_ledger(spark: SparkSession, source_dir: str, master_log_reader, out_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Enrich the ledger stream with the ATM master table as it changes.

    ``master_log_reader`` is a function of the session returning the decoded ATM master
    changelog. It is called again for every micro-batch, so each batch joins the master table as
    it stands when the batch runs (a static DataFrame would keep its first file listing).
    """
    legs = ledger_stream(spark, source_dir, max_files_per_trigger)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        master = tables.atm_master_current(master_log_reader(s))
        _write_batch(enrich.enrich_transactions(batch, master), _batch_folder(out_dir, batch_id))

    writer = legs.writeStream.foreachBatch(enrich_batch)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_enriched_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed_many(spark, f"{out_dir}/batch=*", ENRICHED_SCHEMA)
