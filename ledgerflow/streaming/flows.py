"""Whole applications as one stream each: every log and table they keep moves on with one commit.

Records are recognised by one bit for each offset, so the copies of a record count once however late
they land, and a million records take about 125 KB of state before compression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import balances, decode, enrich, ledger, tables, typed
from ledgerflow.plans.outputs import read_committed, write_once
from ledgerflow.sources.logs import LOG_ORDER, distinct_records
from ledgerflow.streaming.commits import Batch, State, read_output, read_state, start_flow
from ledgerflow.streaming.sources import read_log_stream

SEEN = State("partition int, bucket bigint, offsets binary", ["partition", "bucket"], {"offsets": "bitmap_or_agg"})
ACCOUNT_TOTALS = State("account string, saldo bigint", ["account"], {"saldo": "sum"})
KEY_TOTALS = State("key string, saldo bigint", ["key"], {"saldo": "sum"})
ACTIVITY = State("account string, block bigint, first_leg timestamp, last_leg timestamp, amount bigint", ["account", "block"],
                 {"first_leg": "min", "last_leg": "max", "amount": "sum"})
CLOCK = State("micros bigint, days int", [], {"micros": "max", "days": "max"})
_MASTER = {"record_time": "timestamp", "key": "string", "is_null": "boolean", "is_object": "boolean", "zip": "string", "city": "string",
           "latitude": "decimal(9,6)", "longitude": "decimal(9,6)"}
MASTER_RECORDS = State("partition int, offset bigint, " + ", ".join(f"{c} {t}" for c, t in _MASTER.items()), ["partition", "offset"],
                       dict.fromkeys(_MASTER, "any_value"))

_SIDES = "withdrawn struct<amount: bigint, atm: string>, deposit struct<amount: bigint, atm: string>"
EVENT_LOGS = f"log string, partition int, offset bigint, key string, old_key string, account string, timestamp bigint, {_SIDES}"
TYPED_STATE = "partition int, offset bigint, record_time timestamp, key string, id string, saldo bigint, number bigint"
TYPED_BY_ATM = f"partition int, offset bigint, key string, id string, timestamp bigint, {_SIDES}"
MASTER_CHANGES = ("partition int, offset bigint, record_time timestamp, id string, removed boolean, zip string, city string, "
                  "latitude decimal(9,6), longitude decimal(9,6)")
ENRICHED = ("partition int, offset bigint, leg int, account string, amount bigint, transaction string, atm string, city string, "
            "record_time timestamp, correction boolean, number bigint")
DORMANCY_CHANGES = ("account string, last_leg timestamp, saldo bigint, cleared_at timestamp, change string, number bigint")


def unseen(rows: DataFrame, source: DataFrame, batch: Batch, state: str = "seen") -> DataFrame:
    """Decoded ``rows`` of records that no earlier batch had, copies within this one once.

    ``source`` holds the same records undecoded. Only the state of its range of offsets is read.
    """
    bucket, position = F.bitmap_bucket_number("offset"), F.bitmap_bit_position("offset")
    first, last = source.agg(F.min(bucket), F.max(bucket)).first()
    seen = SEEN.merged(batch.state(state, SEEN).where(F.col("bucket").between(first, last)))
    byte = F.conv(F.hex(F.substring("offsets", (F.col("position") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (F.col("position") % 8).cast("int")).bitwiseAND(1)
    placed = distinct_records(rows).withColumns({"bucket": bucket, "position": position})
    return placed.join(seen, ["partition", "bucket"], "left").where(F.coalesce(bit, F.lit(0)) == 0).select(*rows.columns)


def write_seen(new: DataFrame, batch: Batch, state: str = "seen") -> None:
    offsets = F.bitmap_construct_agg(F.bitmap_bit_position("offset"))
    found = new.groupBy("partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(offsets.alias("offsets"))
    batch.write(found.sort("bucket"), state)


# ---------------------------------------------------------------------------------------------
# ATM events by the SQL rules


def event_logs(events: DataFrame) -> DataFrame:
    """The rows of the withdrawals, deposits and by-ATM logs, told apart by ``log``."""
    split, side = ledger.split_atm_events(events), F.struct("amount", "atm")
    is_withdrawal = F.col("branch") == "withdrawn"
    branches = split.select(F.when(is_withdrawal, "withdrawals").otherwise("deposits").alias("log"), "partition", "offset", "key",
                            F.lit(None).cast("string").alias("old_key"), "account", "timestamp",
                            F.when(is_withdrawal, side).alias("withdrawn"), F.when(~is_withdrawal, side).alias("deposit"))
    return branches.union(ledger.rekey_by_atm(events).select(F.lit("by_atm"), "partition", "offset", "atm_key", "old_key", "account",
                                                             "timestamp", "withdrawn", "deposit"))


def start_event_flow(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep everything that follows from the ATM event log up to date as events arrive.

    Outputs: ``logs`` (withdrawals, deposits and events by ATM), ``ledger``, ``quarantine`` with the
    reason, and the balances, which take part as the change of each account in each batch.
    """

    def write(rows: DataFrame, batch: Batch) -> None:
        new = batch.write(unseen(decode.stage_atm_events(rows), rows, batch), "decoded")
        events = new.where("status is null").select(*decode.ATM_EVENT_COLUMNS)
        batch.write(new.where("status is not null").select("partition", "offset", "record_time", "key", "value", F.col("status").alias("reason")), "quarantine")
        batch.write(event_logs(events), "logs")
        legs = batch.write(ledger.atm_ledger(events), "ledger")
        batch.write(balances.account_balances(legs), "balances")
        write_seen(new, batch)

    log = read_log_stream(spark, source_dir, max_files_per_trigger)
    return start_flow(log, out_dir, checkpoint_dir, write, {"balances": ACCOUNT_TOTALS, "seen": SEEN}, trigger)


def read_event_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "logs", EVENT_LOGS).select("log", "partition", "offset", "key", "old_key", "account", "timestamp",
                                                                  "withdrawn", "deposit")


def read_flow_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, out_dir, "balances", ACCOUNT_TOTALS)


# ---------------------------------------------------------------------------------------------
# Typed events


def start_typed_app(spark: SparkSession, source_dir: str, state_log: DataFrame, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep typed balances that start from the stored account state, and events by ATM.

    ``state_log`` is the decoded account state log. What it says at the first start is written down
    and used from then on, so records added to it later are not counted on top of the stream's own.
    Outputs: ``account_state`` (the balance after each event), ``by_atm``, and ``quarantine``.
    """
    opening_dir = f"{out_dir}/opening"
    write_once(spark, typed.opening_balances(tables.stored_account_state(state_log)), opening_dir)

    def write(rows: DataFrame, batch: Batch) -> None:
        new = batch.write(unseen(decode.validate_typed_events(rows), rows, batch), "checked")
        accepted, keyed = new.where("valid"), new.where("valid and key is not null")
        opening = read_committed(batch.spark, opening_dir).select("key", F.col("start").alias("saldo"))
        start = KEY_TOTALS.merged(batch.state("balances", KEY_TOTALS).union(opening)).withColumnRenamed("saldo", "start")
        running = typed.typed_running_balance(keyed, start=start)
        batch.write(running.withColumn("number", F.lit(batch.number).cast("bigint")), "account_state")
        batch.write(keyed.groupBy("key").agg(F.sum(typed.typed_change()).alias("saldo")), "balances")
        batch.write(ledger.rekey_by_atm_typed(accepted), "by_atm")
        batch.write(new.where("not valid or key is null").withColumn("reason", F.coalesce("reason", F.lit("null_key"))), "quarantine")
        write_seen(new, batch)

    log = read_log_stream(spark, source_dir, max_files_per_trigger)
    return start_flow(log, out_dir, checkpoint_dir, write, {"balances": KEY_TOTALS, "seen": SEEN}, trigger)


def read_typed_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every balance appended to the account state."""
    return read_output(spark, out_dir, "account_state", TYPED_STATE)


def current_typed_state(spark: SparkSession, state_log: DataFrame, out_dir: str) -> DataFrame:
    """``key, id, saldo`` now: the last balance appended for each key, else its stored state.

    Balances count in the order they were appended, as events may land out of order.
    """
    last = tables.latest_per_key(read_typed_state(spark, out_dir), "key", ["id", "saldo"], order=["number", *LOG_ORDER])
    stored = tables.stored_account_state(state_log).where("not closed").select("key", "id", "saldo")
    return last.union(stored.join(last, "key", "left_anti"))


# ---------------------------------------------------------------------------------------------
# ATM master data


def start_master_changes(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Deliver every change of the ATM master table once: new versions, and removals as such."""

    def write(rows: DataFrame, batch: Batch) -> None:
        new = batch.write(unseen(decode.decode_atm_state(rows), rows, batch), "decoded")
        change = [F.col("key").alias("id"), F.col("is_null").alias("removed"), *tables.MASTER_COLUMNS]
        batch.write(new.where("is_null or is_object").select("partition", "offset", "record_time", *change), "changes")
        write_seen(new, batch)

    return start_flow(read_log_stream(spark, source_dir, max_files_per_trigger), out_dir, checkpoint_dir, write, {"seen": SEEN}, trigger)


def read_master_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "changes", MASTER_CHANGES)


# ---------------------------------------------------------------------------------------------
# Ledger legs with the master version of their own time


def start_asof_enrichment(spark: SparkSession, events_dir: str, master_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Deliver each ledger leg on arrival with the ATM master version that held at its record time.

    Both logs are read as streams and may land in any order. A version or removal that lands after
    legs of its time delivers those legs again, as corrections. Only the span in which the new record
    held is looked up, so legs before it are skipped by the statistics of the files. Output: ``enriched``.
    """

    def write(rows: DataFrame, batch: Batch) -> None:
        events, changes = (rows.where(F.col("log") == log).drop("log") for log in ("events", "master"))
        new = batch.write(unseen(decode.decode_atm_events(events), events, batch, "seen_events"), "decoded")
        master = batch.write(unseen(decode.decode_atm_state(changes), changes, batch, "seen_master").select(*MASTER_RECORDS.key, *_MASTER), "master")
        write_seen(new, batch, "seen_events")
        write_seen(master, batch, "seen_master")

        known = batch.state("master", MASTER_RECORDS).withColumn("new", F.lit(False))
        spans = tables.atm_master_spans(known.unionByName(master.withColumn("new", F.lit(True))))
        legs = ledger.atm_ledger(new).select(*ledger.LEG_ID, "account", "amount", "atm", "record_time", F.lit(False).alias("correction"))
        changed = spans.where("new and (valid_to is null or valid_to > valid_from)")
        since = changed.agg(F.unix_micros(F.min("valid_from"))).first()[0]
        if since is not None:
            delivered = read_output(batch.spark, out_dir, "enriched", ENRICHED).where(~F.col("correction"))
            recent = delivered.where(F.col("record_time") >= F.timestamp_micros(F.lit(since)))
            legs = legs.union(enrich.legs_within(recent, changed).select(*legs.columns[:-1], F.lit(True)))
        enriched = enrich.enrich_transactions_asof(legs, spans.where("not is_null"), "record_time", "correction")
        batch.write(enriched.withColumn("number", F.lit(batch.number).cast("bigint")), "enriched")

    logs = [read_log_stream(spark, folder, max_files_per_trigger).withColumn("log", F.lit(name))
            for name, folder in (("events", events_dir), ("master", master_dir))]
    states = {"master": MASTER_RECORDS, "seen_events": SEEN, "seen_master": SEEN}
    return start_flow(logs[0].union(logs[1]), out_dir, checkpoint_dir, write, states, trigger)


def read_asof_enrichment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every leg once, as last delivered."""
    rest = enrich.ENRICHED_COLUMNS[len(ledger.LEG_ID):]
    last = read_output(spark, out_dir, "enriched", ENRICHED).groupBy(*ledger.LEG_ID).agg(F.max_by(F.struct(*rest), "number").alias("last"))
    return last.select(*ledger.LEG_ID, "last.*")


# ---------------------------------------------------------------------------------------------
# Quiet accounts


def start_dormancy(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, days: int = 7,
                   max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Raise accounts without a ledger leg for more than ``days`` days, and clear them on their next leg.

    The clock is the latest record time read so far, so an account is raised although no record of
    its own arrives. Output ``changes``: quiet spells that were ``raised``, ``cleared``, or ``revoked``
    because a leg landed late; a repeated spell replaces its earlier row, as late legs also change
    balances. Only accounts with new legs, or that the clock has just passed, are compared.
    """

    def write(rows: DataFrame, batch: Batch) -> None:
        new = batch.write(unseen(decode.decode_atm_events(rows), rows, batch), "decoded")
        write_seen(new, batch)
        blocks = batch.write(balances.activity_blocks(ledger.atm_ledger(new), days), "activity")
        read = batch.write(rows.agg(F.max(F.unix_micros("record_time")).alias("micros")).withColumn("days", F.lit(days)), "clock")
        stored = batch.state("clock", CLOCK)
        before, now = CLOCK.merged(stored).first(), CLOCK.merged(stored.union(read)).first()
        if now.days != days or before.days not in (None, days):
            raise ValueError(f"{out_dir} was started with {before.days} days; use another folder for {days}")

        clocks = [F.timestamp_micros(F.lit(c.micros).cast("bigint")) for c in (before, now)]
        known = batch.state("activity", ACTIVITY)
        passed = known.where(F.col("last_leg").between(*[c - F.make_dt_interval(F.lit(days)) for c in clocks]))
        concerned = blocks.select("account").union(passed.select("account")).distinct()
        earlier = known.join(concerned, "account", "left_semi")
        was, now_quiet = (balances.quiet_spells(ACTIVITY.merged(b), clock, days).drop("idle_days").withColumn("spell", F.struct("saldo", "cleared_at"))
                          for b, clock in zip((earlier, earlier.union(blocks)), clocks))
        both = now_quiet.join(was.select("account", "last_leg", F.col("spell").alias("old")), ["account", "last_leg"], "full")
        change = F.when(F.col("spell").isNull(), "revoked").when(F.col("cleared_at").isNull(), "raised").otherwise("cleared")
        changes = both.where(~F.col("spell").eqNullSafe(F.col("old"))).select("account", "last_leg", "saldo", "cleared_at", change.alias("change"))
        batch.write(changes.withColumn("number", F.lit(batch.number).cast("bigint")), "changes")

    log = read_log_stream(spark, source_dir, max_files_per_trigger)
    return start_flow(log, out_dir, checkpoint_dir, write, {"activity": ACTIVITY, "clock": CLOCK, "seen": SEEN}, trigger)


def read_dormancy_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "changes", DORMANCY_CHANGES)


def read_quiet_spells(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quiet spells by what has been read so far; those without ``cleared_at`` still last."""
    clock = read_state(spark, out_dir, "clock", CLOCK).first()
    return balances.quiet_spells(read_state(spark, out_dir, "activity", ACTIVITY), F.timestamp_micros(F.lit(clock.micros).cast("bigint")), clock.days or 0)
