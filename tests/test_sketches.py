"""Approximate queries checked against exact brute-force answers within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ledgerflow.plans import batch


@pytest.fixture(scope="module")
def legs(spark, sf01):
    return batch.atm_ledger(spark, sf01).select("atm", "account", "amount", "leg").collect()


def test_distinct_accounts_within_five_percent(spark, sf01, legs):
    exact_legs = Counter(r.atm for r in legs)
    accounts = defaultdict(set)
    for r in legs:
        if r.account is not None:
            accounts[r.atm].add(r.account)
    got = {r.atm: r for r in batch.approx_distinct_accounts_per_atm(spark, sf01).collect()}
    assert set(got) == set(exact_legs)
    for atm, r in got.items():
        assert r.legs == exact_legs[atm]
        n = len(accounts[atm])
        assert abs(r.accounts - n) <= 0.05 * n


def test_withdrawal_quantiles_within_rank_error(spark, sf01, legs):
    amounts = defaultdict(list)
    for r in legs:
        if r.leg == 0:
            amounts[r.atm].append(abs(r.amount))
    got = {r.atm: r for r in batch.approx_withdrawal_quantiles(spark, sf01).collect()}
    assert set(got) == set(amounts)
    for atm, r in got.items():
        values = amounts[atm]
        n = len(values)
        assert r.withdrawals == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_accounts(spark, sf01, legs):
    counts = Counter(r.account for r in legs if r.account is not None)
    total = sum(counts.values())
    got = {r.account: r.legs for r in batch.approx_top_accounts(spark, sf01).collect()}
    for account, n in counts.items():
        if n >= 0.01 * total:
            assert account in got
        if n < 0.009 * total:
            assert account not in got
    for account, est in got.items():
        assert abs(est - counts[account]) <= 0.01 * counts[account]
