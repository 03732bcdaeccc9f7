"""The two-record golden flow through every SQL stage, and the typed-profile unit cases."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerflow.operators import balances, decode, ledger, typed
from tests.logs import event, log_df, rows, typed_event

# Account 1 deposits 100 at ATM 2 at time 1; account 2 withdraws 50 at ATM 3 at time 10.
GOLDEN = [
    (0, 0, 1, "1", event("1", 1, deposit=(100, "2"))),
    (0, 1, 10, "2", event("2", 10, withdrawn=(-50, "3"))),
]


def test_split(spark):
    events = decode.decode_atm_events(log_df(spark, GOLDEN))
    got = rows(ledger.split_atm_events(events), "branch", "key", "account", "timestamp", "amount", "atm")
    assert got == sorted([("deposit", "1", "1", 1, 100, "ATM-2"),
                          ("withdrawn", "2", "2", 10, 50, "ATM-3")], key=repr)


def test_ledger_from_split_rows(spark):
    events = decode.decode_atm_events(log_df(spark, GOLDEN))
    legs = ledger.ledger_from_split(ledger.split_atm_events(events))
    assert rows(legs, "key", "account", "timestamp", "amount", "atm", "transaction") == sorted([
        ("1", "1", 1, 100, "ATM-2", "deposit"), ("2", "2", 10, -50, "ATM-3", "withdrawn")], key=repr)


def test_events_to_ledger(spark):
    legs = ledger.atm_ledger(decode.decode_atm_events(log_df(spark, GOLDEN)))
    assert rows(legs, "leg", "key", "account", "timestamp", "amount", "atm", "transaction") == sorted([
        (1, "1", "1", 1, 100, "ATM-2", "deposit"), (0, "2", "2", 10, -50, "ATM-3", "withdrawn")],
        key=repr)


def test_end_to_end_balances(spark):
    legs = ledger.atm_ledger(decode.decode_atm_events(log_df(spark, GOLDEN)))
    assert rows(balances.account_balances(legs)) == [("1", 100), ("2", -50)]


def test_balances_from_ledger_rows(spark):
    # the balance stage fed with ledger rows directly
    ledger_rows = log_df(spark, [
        (0, 0, 1, "1", {"account": "1", "timestamp": 1, "amount": 100, "atm": "ATM-2",
                        "transaction": "deposit"}),
        (0, 1, 10, "2", {"account": "2", "timestamp": 10, "amount": -50, "atm": "ATM-3",
                         "transaction": "withdrawn"}),
    ])
    got = balances.ledger_log_balances(decode.decode_ledger_log(ledger_rows))
    assert rows(got) == [("1", 100, 1), ("2", -50, 1)]


def test_rekey_by_atm_keeps_old_key_and_writes_nulls(spark):
    rekeyed = ledger.rekey_by_atm(decode.decode_atm_events(log_df(spark, GOLDEN)))
    assert rows(rekeyed, "atm_key", "old_key") == [("2", "1"), ("3", "2")]
    value = F.to_json(F.struct(F.col("old_key").alias("key"), "account", "timestamp", "withdrawn",
                               "deposit"), {"ignoreNullFields": "false"})
    got = {r.atm_key: json.loads(r.v) for r in rekeyed.select("atm_key", value.alias("v")).collect()}
    assert got["2"] == {"key": "1", "account": "1", "timestamp": 1, "withdrawn": None,
                        "deposit": {"amount": 100, "atm": "2"}}
    assert got["3"] == {"key": "2", "account": "2", "timestamp": 10, "deposit": None,
                        "withdrawn": {"amount": -50, "atm": "3"}}


def _typed(spark, events):
    log = log_df(spark, [(0, i, 100 + i, "foo", e) for i, e in enumerate(events)])
    return decode.valid_typed_events(log)


def test_typed_first_deposit_opens_account(spark):
    out = typed.typed_running_balance(_typed(spark, [typed_event("foo", 1, deposit=(100, "foo"))]))
    assert rows(out, "key", "id", "saldo") == [("foo", "foo", 100)]


def test_typed_positive_withdrawal_is_subtracted(spark):
    events = [typed_event("foo", 1, deposit=(100, "a")), typed_event("foo", 2, deposit=(50, "a")),
              typed_event("foo", 3, withdrawn=(20, "a"))]
    out = typed.typed_running_balance(_typed(spark, events))
    assert [r.saldo for r in out.orderBy("offset").collect()] == [100, 150, 130]


def test_typed_rekey_uses_deposit_atm(spark):
    out = ledger.rekey_by_atm_typed(_typed(spark, [typed_event("id1", 7, deposit=(100, "a"))]))
    r = out.collect()[0]
    assert (r.key, r.id, r.timestamp, r.deposit.amount) == ("a", "id1", 7, 100)
