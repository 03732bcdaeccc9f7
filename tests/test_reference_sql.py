"""Each batch query equals its reference SQL run in DuckDB, as a multiset of rows."""

from __future__ import annotations

import pytest

from ledgerflow.plans import batch
from ledgerflow.plans import reference_sql as R
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = {
    "account_balances": (batch.account_balances, R.ACCOUNT_BALANCES),
    "account_balance_asof": (batch.account_balance_asof, R.ACCOUNT_BALANCE_ASOF),
    "lookup_balance": (batch.lookup_balance, R.LOOKUP_BALANCE),
    "atm_ledger": (batch.atm_ledger, R.ATM_LEDGER),
    "split_atm_events": (batch.split_atm_events, R.SPLIT_ATM_EVENTS),
    "project_movements": (batch.project_movements, R.PROJECT_MOVEMENTS),
    "decode_atm_events": (batch.decode_atm_events_query, R.DECODE_ATM_EVENTS),
    "rekey_by_atm": (batch.rekey_by_atm, R.REKEY_BY_ATM),
    "balance_changelog": (batch.balance_changelog, R.BALANCE_CHANGELOG),
    "daily_account_statement": (batch.daily_account_statement, R.DAILY_ACCOUNT_STATEMENT),
    "top_accounts_by_turnover": (batch.top_accounts_by_turnover, R.TOP_ACCOUNTS_BY_TURNOVER),
    "windowed_activity": (batch.windowed_activity, R.WINDOWED_ACTIVITY),
    "windowed_activity_net": (batch.windowed_activity_net, R.WINDOWED_ACTIVITY_NET),
    "velocity_alerts": (batch.velocity_alerts, R.VELOCITY_ALERTS),
    "velocity_alerts_net": (batch.velocity_alerts_net, R.VELOCITY_ALERTS_NET),
    "atm_master_current": (batch.atm_master_current, R.ATM_MASTER_CURRENT),
    "enrich_transactions": (batch.enrich_transactions, R.ENRICH_TRANSACTIONS),
    "atm_distance_from_point": (batch.atm_distance_from_point, R.ATM_DISTANCE_FROM_POINT),
    "unknown_atm_transactions": (batch.unknown_atm_transactions, R.UNKNOWN_ATM_TRANSACTIONS),
    "atm_daily_cash_flow": (batch.atm_daily_cash_flow, R.ATM_DAILY_CASH_FLOW),
    "late_event_report": (batch.late_event_report, R.LATE_EVENT_REPORT),
    "offset_gap_report": (batch.offset_gap_report, R.OFFSET_GAP_REPORT),
    "dedupe_replayed_records": (batch.dedupe_replayed_records, R.DEDUPE_REPLAYED_RECORDS),
    "replay_log_range": (batch.replay_log_range, R.REPLAY_LOG_RANGE),
    "replay_new_records": (batch.replay_new_records, R.REPLAY_NEW_RECORDS),
    "compact_atm_changelog": (batch.compact_atm_changelog, R.COMPACT_ATM_CHANGELOG),
    "compact_account_state_log": (batch.compact_account_state_log, R.COMPACT_ACCOUNT_STATE_LOG),
    "ledger_log_balances": (batch.ledger_log_balances, R.LEDGER_LOG_BALANCES),
    "classify_transactions": (batch.classify_transactions, R.CLASSIFY_TRANSACTIONS),
    "validate_ledger_log": (batch.validate_ledger_log_query, R.VALIDATE_LEDGER_LOG),
    "full_ledger_balances": (batch.full_ledger_balances, R.FULL_LEDGER_BALANCES),
    "profile_disagreement_report": (batch.profile_disagreement_report, R.PROFILE_DISAGREEMENT_REPORT),
    "approx_top_accounts": (batch.approx_top_accounts, R.APPROX_TOP_ACCOUNTS),
    "validate_typed_events": (batch.validate_typed_events, R.VALIDATE_TYPED_EVENTS),
    "typed_running_balance": (batch.typed_running_balance, R.TYPED_RUNNING_BALANCE),
    "rejected_events_report": (batch.rejected_events_report, R.REJECTED_EVENTS_REPORT),
    "event_time_assignment": (batch.event_time_assignment, R.EVENT_TIME_ASSIGNMENT),
    "typed_balances_from_state": (batch.typed_balances_from_state, R.TYPED_BALANCES_FROM_STATE),
    "account_state_current": (batch.account_state_current, R.ACCOUNT_STATE_CURRENT),
    "snapshot_limit": (batch.snapshot_limit, R.SNAPSHOT_LIMIT),
    "atm_master_asof": (batch.atm_master_asof, R.ATM_MASTER_ASOF),
    "atm_master_history": (batch.atm_master_history, R.ATM_MASTER_HISTORY),
    "enrich_transactions_asof": (batch.enrich_transactions_asof, R.ENRICH_TRANSACTIONS_ASOF),
    "impossible_travel": (batch.impossible_travel, R.IMPOSSIBLE_TRAVEL),
    "overdrawn_accounts": (batch.overdrawn_accounts, R.OVERDRAWN_ACCOUNTS),
    "typed_final_balances": (batch.typed_final_balances, R.TYPED_FINAL_BALANCES),
    "rekey_by_atm_typed": (batch.rekey_by_atm_typed, R.REKEY_BY_ATM_TYPED),
    "producer_retries": (batch.producer_retries, R.PRODUCER_RETRIES),
    "atm_hourly_load": (batch.atm_hourly_load, R.ATM_HOURLY_LOAD),
    "closed_account_activity": (batch.closed_account_activity, R.CLOSED_ACCOUNT_ACTIVITY),
    "account_dormancy": (batch.account_dormancy, R.ACCOUNT_DORMANCY),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, tables):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{tables}"
    query, sql = CASES[name]
    got = query(spark, tables_dir)
    cols, want = duck_rows(duck(tables_dir), sql)
    assert got.columns == cols
    have = spark_rows(got)
    assert have == want, diff(have, want)
