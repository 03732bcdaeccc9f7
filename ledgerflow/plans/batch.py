"""Read-only queries over a folder of landed logs.

Each function takes ``(spark, tables_dir)`` plus keyword parameters with the documented
defaults and returns a DataFrame. Landing copies (rows sharing partition and offset) count once
everywhere; producer retries (a new offset) count as records of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import activity, balances, enrich, ledger, reports, sketches, tables, typed
from ledgerflow.operators.decode import atm_event_quarantine, decode_atm_events, validate_ledger_log
from ledgerflow.operators.running import DEFAULT_BUCKET_SECONDS
from ledgerflow.plans import inputs
from ledgerflow.sources import logs
from ledgerflow.sources.logs import distinct_records, read_log, utc_instant

DEFAULT_ACCOUNT = "4406120037"
DEFAULT_AS_OF = "2026-03-16T00:00:00Z"


# ---------------------------------------------------------------------------------------------
# Raw log access


def replay_log_range(spark: SparkSession, tables_dir: str, start_offset: int = 0,
                     end_offset: int = 1000) -> DataFrame:
    """Raw ATM event records with ``start_offset <= offset < end_offset`` in every partition."""
    return logs.replay_range(read_log(spark, tables_dir, inputs.ATM_EVENTS), start_offset, end_offset)


def replay_new_records(spark: SparkSession, tables_dir: str,
                       since: str = "2026-03-20T00:00:00Z") -> DataFrame:
    """Raw ATM event records stored at or after ``since``."""
    return logs.records_since(read_log(spark, tables_dir, inputs.ATM_EVENTS), since)


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ATM event log with one row per ``(partition, offset)``."""
    return logs.dedupe_records(read_log(spark, tables_dir, inputs.ATM_EVENTS))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: records, copies, offset range, missing offsets and time range."""
    return logs.offset_gap_report(read_log(spark, tables_dir, inputs.ATM_EVENTS))


# ---------------------------------------------------------------------------------------------
# Decoding, split, ledger


def decode_atm_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded ATM events, one row per record; undecodable records are left out."""
    return inputs.events(spark, tables_dir)


def atm_event_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the ATM event log that are NULL or not JSON objects, with a reason."""
    return distinct_records(atm_event_quarantine(read_log(spark, tables_dir, inputs.ATM_EVENTS)))


def split_atm_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal and deposit rows, positive amounts and ``ATM-`` ids, one per branch and record."""
    raw = decode_atm_events(read_log(spark, tables_dir, inputs.ATM_EVENTS))
    return distinct_records(ledger.split_atm_events(raw), ["branch", "partition", "offset"])


def atm_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed ledger legs derived from the ATM event log."""
    return inputs.legs(spark, tables_dir)


def project_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger legs as movement rows: id (account), ATM and signed amount."""
    return ledger.project_movements(inputs.legs(spark, tables_dir, ["account", "atm", "amount"]))


def rekey_by_atm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded ATM events keyed by the raw ATM id, the old key kept in the row."""
    return ledger.rekey_by_atm(inputs.events(spark, tables_dir))


def encode_ledger_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger legs as keyed JSON records (NULL fields written, key not in the value)."""
    return ledger.encode_ledger_records(inputs.legs(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str, max_lag_ms: int = 60_000) -> DataFrame:
    """ATM events recorded more than ``max_lag_ms`` after their payload time."""
    return reports.late_event_report(inputs.events(spark, tables_dir), max_lag_ms)


def profile_disagreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ATM events whose balance change differs between the SQL and the typed rules."""
    return reports.profile_disagreement_report(inputs.events(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Balances (SQL profile)


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance of every account: the sum of its ledger legs."""
    return balances.account_balances(inputs.legs(spark, tables_dir, ["account", "amount"]))


def account_balance_asof(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Balances counting only legs recorded at or before ``as_of``."""
    rows = (inputs.raw_legs(spark, tables_dir)
            .filter(F.col("record_time") <= utc_instant(as_of))
            .select("partition", "offset", "leg", "account", "amount"))
    return balances.account_balances(distinct_records(rows, ledger.LEG_ID))


def lookup_balance(spark: SparkSession, tables_dir: str, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """The balance of exactly ``account``; legs of other accounts are dropped before any shuffle."""
    rows = (inputs.raw_legs(spark, tables_dir).filter(F.col("account") == F.lit(account))
            .select("partition", "offset", "leg", "account", "amount"))
    return balances.account_balances(distinct_records(rows, ledger.LEG_ID))


def snapshot_limit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of the balance table."""
    return balances.snapshot_limit(account_balances(spark, tables_dir), n)


def balance_changelog(spark: SparkSession, tables_dir: str,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each account's balance after every leg, in record order (running sums per time bucket
    of ``bucket_seconds``, so one account never sorts in a single task)."""
    return balances.balance_changelog(
        inputs.legs(spark, tables_dir, ["record_time", "account", "amount"]), bucket_seconds,
        inputs.heavy_keys(spark, tables_dir, inputs.ATM_EVENTS, "account"))


def closed_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with ledger legs after they were closed, with their number and total."""
    return balances.closed_account_activity(inputs.legs(spark, tables_dir, ["record_time", "account", "amount"]),
                                            inputs.account_state(spark, tables_dir))


def account_dormancy(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-30T00:00:00Z",
                     days: int = 7) -> DataFrame:
    """Accounts without a leg in the ``days`` days before ``as_of``, with their last leg and
    balance then."""
    rows = (inputs.raw_legs(spark, tables_dir)
            .filter(F.col("record_time") <= utc_instant(as_of))
            .select("partition", "offset", "leg", "record_time", "account", "amount"))
    return balances.account_dormancy(distinct_records(rows, ledger.LEG_ID), utc_instant(as_of), days)


def daily_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: opening, credits, debits, closing and leg count."""
    return balances.daily_account_statement(
        inputs.legs(spark, tables_dir, ["record_time", "account", "amount"]))


def top_accounts_by_turnover(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest gross turnover."""
    return balances.top_accounts_by_turnover(inputs.legs(spark, tables_dir, ["account", "amount"]), n)


def ledger_log_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances and row counts from rows written straight to the ledger log."""
    return balances.ledger_log_balances(inputs.ledger_rows(spark, tables_dir))


def full_ledger_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances over ATM-derived legs plus rows written straight to the ledger log."""
    return balances.full_ledger_balances(inputs.legs(spark, tables_dir, ["account", "amount"]),
                                         inputs.ledger_rows(spark, tables_dir))


def classify_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger log rows labelled by the sign of their amount."""
    return ledger.classify_transactions(inputs.ledger_rows(spark, tables_dir))


def validate_ledger_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger log record with a validity flag and the first failing check."""
    checked = distinct_records(validate_ledger_log(read_log(spark, tables_dir, inputs.LEDGER_LOG)))
    return checked.select("partition", "offset", "account", "valid", "reason")


# ---------------------------------------------------------------------------------------------
# Windows and sketches


def windowed_activity(spark: SparkSession, tables_dir: str, size: str = activity.WINDOW_SIZE) -> DataFrame:
    """Per account and 5-minute window: leg count and gross amount."""
    return activity.windowed_activity(
        inputs.legs(spark, tables_dir, ["record_time", "account", "amount"]), size, gross=True)


def windowed_activity_net(spark: SparkSession, tables_dir: str,
                          size: str = activity.WINDOW_SIZE) -> DataFrame:
    """Per account and 5-minute window: leg count and net signed amount."""
    return activity.windowed_activity(
        inputs.legs(spark, tables_dir, ["record_time", "account", "amount"]), size, gross=False)


def velocity_alerts(spark: SparkSession, tables_dir: str, size: str = activity.WINDOW_SIZE,
                    min_movements: int = activity.MIN_MOVEMENTS,
                    min_total: int = activity.MIN_TOTAL) -> DataFrame:
    """Windows with at least two legs totalling at least 100 gross."""
    return activity.velocity_alerts(windowed_activity(spark, tables_dir, size), min_movements, min_total)


def velocity_alerts_net(spark: SparkSession, tables_dir: str, size: str = activity.WINDOW_SIZE,
                        min_movements: int = activity.MIN_MOVEMENTS,
                        min_total: int = activity.MIN_TOTAL) -> DataFrame:
    """Windows with at least two legs whose net total is at least 100."""
    return activity.velocity_alerts(windowed_activity_net(spark, tables_dir, size), min_movements,
                                    min_total)


def approx_distinct_accounts_per_atm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ATM: leg count and an estimate of distinct accounts."""
    return sketches.approx_distinct_accounts_per_atm(inputs.legs(spark, tables_dir, ["atm", "account"]))


def approx_withdrawal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ATM: withdrawal count and approximate median and 95th percentile amounts."""
    return sketches.approx_withdrawal_quantiles(inputs.legs(spark, tables_dir, ["atm", "amount"]))


def approx_top_accounts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all legs, with their leg counts."""
    return sketches.approx_top_accounts(inputs.legs(spark, tables_dir, ["account"]), share)


# ---------------------------------------------------------------------------------------------
# Master data and enrichment


def atm_master_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ATM master table from its changelog."""
    return tables.atm_master_current(inputs.atm_state(spark, tables_dir))


def atm_master_asof(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ATM master table as it stood at ``as_of``."""
    return tables.atm_master_current(inputs.atm_state(spark, tables_dir), utc_instant(as_of))


def atm_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every ATM master version."""
    return tables.atm_master_history(inputs.atm_state(spark, tables_dir))


def account_state_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current account state: latest non-deleted state per key."""
    return tables.account_state_current(inputs.account_state(spark, tables_dir))


def compact_atm_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ATM master changelog reduced to each key's last record, tombstones kept."""
    return tables.compact_changelog(read_log(spark, tables_dir, inputs.ATM_STATE))


def compact_account_state_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account state changelog reduced to each key's last record, tombstones kept."""
    return tables.compact_changelog(read_log(spark, tables_dir, inputs.ACCOUNT_STATE))


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with its sign label and the zip and city of its ATM (current master data)."""
    return enrich.enrich_transactions(
        inputs.legs(spark, tables_dir, ["account", "amount", "atm"]),
        atm_master_current(spark, tables_dir))


def enrich_transactions_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with the master version valid when it was recorded."""
    return enrich.enrich_transactions_asof(
        inputs.legs(spark, tables_dir, ["record_time", "account", "amount", "atm"]),
        atm_master_history(spark, tables_dir))


def atm_distance_from_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole kilometres from each matched leg's ATM to the reference point."""
    return enrich.atm_distance_from_point(inputs.legs(spark, tables_dir, ["account", "atm"]),
                                          atm_master_current(spark, tables_dir))


def unknown_atm_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger activity at ATM ids the master table does not know."""
    return enrich.unknown_atm_transactions(
        inputs.legs(spark, tables_dir, ["atm", "account", "amount"]),
        atm_master_current(spark, tables_dir))


def atm_daily_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cash withdrawn and deposited per ATM, with its city."""
    return enrich.atm_daily_cash_flow(
        inputs.legs(spark, tables_dir, ["record_time", "atm", "amount", "transaction"]),
        atm_master_current(spark, tables_dir))


def atm_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly cash withdrawn and deposited per ATM, with each hour's share of the day."""
    return enrich.atm_hourly_load(
        inputs.legs(spark, tables_dir, ["record_time", "atm", "amount", "transaction"]))


def impossible_travel(spark: SparkSession, tables_dir: str, min_km: float = 50.0,
                      max_kmh: float = 900.0,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive legs of an account at ATMs too far apart for the time between them."""
    return enrich.impossible_travel(
        inputs.legs(spark, tables_dir, ["account", "timestamp", "atm"]),
        atm_master_current(spark, tables_dir), min_km, max_kmh, bucket_seconds * 1000,
        inputs.heavy_keys(spark, tables_dir, inputs.ATM_EVENTS, "account"))


# ---------------------------------------------------------------------------------------------
# Typed profile


def validate_typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed record with a validity flag and the first failing check."""
    return inputs.typed_checked(spark, tables_dir).select("partition", "offset", "key", "valid", "reason")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.typed_checked(spark, tables_dir).filter("valid")


def typed_running_balance(spark: SparkSession, tables_dir: str,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running balance per record key from accepted typed events, starting at 0."""
    heavy = inputs.heavy_keys(spark, tables_dir, inputs.TYPED_EVENTS)
    return typed.typed_running_balance(_accepted(spark, tables_dir), bucket_seconds=bucket_seconds,
                                       heavy=heavy).select(*typed.RUNNING_COLUMNS)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.stored_account_state(inputs.account_state(spark, tables_dir))


def _from_state(spark: SparkSession, tables_dir: str,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    start = typed.opening_balances(_stored(spark, tables_dir))
    return typed.typed_running_balance(_accepted(spark, tables_dir), start=start, bucket_seconds=bucket_seconds,
                                       heavy=inputs.heavy_keys(spark, tables_dir, inputs.TYPED_EVENTS))


def typed_balances_from_state(spark: SparkSession, tables_dir: str,
                              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running balance per key starting from the stored account state."""
    return _from_state(spark, tables_dir, bucket_seconds).select(*typed.RUNNING_COLUMNS)


def typed_final_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account state after applying the typed events on top of the stored state."""
    return typed.typed_final_balances(_accepted(spark, tables_dir), _stored(spark, tables_dir))


def overdrawn_accounts(spark: SparkSession, tables_dir: str,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Keys whose running balance (from stored state) went below zero."""
    return typed.overdrawn_accounts(_from_state(spark, tables_dir, bucket_seconds))


def rekey_by_atm_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed events keyed by their raw ATM id."""
    return ledger.rekey_by_atm_typed(_accepted(spark, tables_dir))


def event_time_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time per typed record: payload time when accepted, else record time."""
    return typed.event_time_assignment(inputs.typed_checked(spark, tables_dir))


def encode_typed_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed running balances as keyed JSON records with NULL fields left out."""
    return ledger.encode_typed_balances(typed_running_balance(spark, tables_dir))


def rejected_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected typed records per UTC day and reason."""
    return typed.rejected_events_report(inputs.typed_checked(spark, tables_dir))


def producer_retries(spark: SparkSession, tables_dir: str, window_ms: int = 60_000) -> DataFrame:
    """Records of the ATM event log that resend an earlier record's key and value within
    ``window_ms`` under a new offset (producer retries, which count as records of their own)."""
    log = logs.dedupe_records(read_log(spark, tables_dir, inputs.ATM_EVENTS))
    return reports.producer_retries(log, window_ms)
