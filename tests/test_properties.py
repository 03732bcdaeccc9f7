"""Laws that tie the queries together, on the shared tables and on generated logs."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators import balances, decode, ledger, reports
from ledgerflow.plans import batch
from tests.logs import log_df

BASE = 1_772_409_600_000


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_balance_laws(spark, tables):
    from tests.conftest import data_root

    d = f"{data_root()}/{tables}"
    legs = batch.atm_ledger(spark, d)
    saldo = batch.account_balances(spark, d)
    total = legs.filter(F.col("account").isNotNull()).agg(F.sum("amount")).first()[0]
    assert saldo.agg(F.sum("saldo")).first()[0] == total

    changes = batch.balance_changelog(spark, d)
    order = ["record_time", "partition", "offset", "leg"]
    last = (changes.join(legs.select("partition", "offset", "leg", "record_time"),
                         ["partition", "offset", "leg"])
            .groupBy("account").agg(F.max_by("saldo", F.struct(*order)).alias("saldo")))
    assert last.exceptAll(saldo).count() == 0 and saldo.exceptAll(last).count() == 0

    stmt = batch.daily_account_statement(spark, d)
    closing = stmt.groupBy("account").agg(F.max_by("closing", "day").alias("saldo"))
    assert closing.exceptAll(saldo).count() == 0 and saldo.exceptAll(closing).count() == 0

    assert batch.rekey_by_atm(spark, d).count() == batch.decode_atm_events_query(spark, d).count()


_amount = st.one_of(st.integers(-500, 500), st.just(None), st.sampled_from(['"200"', "-50.5"]))
_atm = st.sampled_from(["qx1", "QX1", " qx2", None, "zz9"])
_txn = st.one_of(st.none(), st.tuples(_amount, _atm))
_event = st.tuples(st.sampled_from(["a", "b", "c", None]), _txn, _txn, st.integers(0, 3))


def _payload(account, w, d, junk):
    """A made-up event payload; ``junk`` 3 writes a cut-off text instead."""
    parts = [f'"account": {json.dumps(account)}', '"timestamp": 5']
    for name, t in (("withdrawn", w), ("deposit", d)):
        if t is not None:
            amount = t[0] if isinstance(t[0], str) else json.dumps(t[0])
            parts.append(f'"{name}": {{"amount": {amount}, "atm": {json.dumps(t[1])}}}')
    text = "{" + ", ".join(parts) + "}"
    return text[: len(text) // 2] if junk == 3 else text


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_event, min_size=1, max_size=25))
def test_generated_logs(spark, events):
    recs = []
    for i, (account, w, d, junk) in enumerate(events):
        recs.append((i % 3, i, BASE + i * 1000, account, _payload(account, w, d, junk)))
        if junk == 1:
            recs.append(recs[-1])                       # a landing copy
    log = log_df(spark, recs).dropDuplicates(["partition", "offset"])
    decoded = decode.decode_atm_events(log)
    legs = ledger.atm_ledger(decoded)

    assert ledger.rekey_by_atm(decoded).count() == decoded.count()
    saldo = balances.account_balances(legs)
    total = legs.filter(F.col("account").isNotNull()).agg(F.sum("amount")).first()[0]
    assert saldo.agg(F.sum("saldo")).first()[0] == total
    changes = balances.balance_changelog(legs)
    assert changes.count() == legs.filter(F.col("account").isNotNull()).count()

    # well-formed events (one struct, right sign, both fields, key equals account) agree
    one = decoded.filter(
        F.col("account").isNotNull()
        & ((F.col("withdrawn").isNotNull() & F.col("deposit").isNull()
            & (F.col("withdrawn.amount") < 0) & F.col("withdrawn.atm").isNotNull())
           | (F.col("deposit").isNotNull() & F.col("withdrawn").isNull()
              & (F.col("deposit.amount") > 0) & F.col("deposit.atm").isNotNull())))
    assert reports.profile_disagreement_report(one).count() == 0
