"""The bucketed running sum and previous-row helpers equal a plain per-key computation,
including for a key that holds a third of the rows and spans many buckets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.operators.running import running_sum, with_previous


def _rows(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 40)}"
        if rnd.random() < 0.01:
            key = None
        t = rnd.randint(0, 50_000)          # many ties on t; offset breaks them
        value = None if rnd.random() < 0.02 else rnd.randint(-100, 100)
        out.append((key, t, i, value))
    return out


def _brute_sum(data, start=None):
    start = start or {}
    acc, out = {}, {}
    for key, t, i, v in sorted((r for r in data if r[0] is not None), key=lambda r: (r[0], r[1], r[2])):
        acc[key] = acc.get(key, start.get(key, 0)) + (v or 0)
        out[i] = acc[key]
    return out


def test_running_sum_matches_brute_force(spark):
    data = _rows(1)
    df = spark.createDataFrame(data, "k string, t long, i long, v long")
    start = spark.createDataFrame([("hot", 1000), ("k3", -5)], "k string, start long")
    hot, none = (spark.createDataFrame([(k,)], "k string") for k in ("hot", "unknown"))
    for bucket_size, st, heavy in ((1000, None, None), (7, start, None), (10**9, start, None), (7, None, hot), (7, start, hot), (7, start, none)):
        bucket = (F.col("t") / bucket_size).cast("long")
        got = running_sum(df, ["k"], ["t", "i"], "v", "s", bucket, start=st, heavy=heavy)
        want = _brute_sum(data, {"hot": 1000, "k3": -5} if st is not None else None)
        assert {r.i: r.s for r in got.collect()} == want


def test_previous_row_matches_brute_force(spark):
    data = _rows(2)
    df = spark.createDataFrame(data, "k string, t long, i long, v long")
    hot = spark.createDataFrame([("hot",), ("hot",), ("k7",)], "k string")
    got, split = (with_previous(df, ["k"], ["t", "i"], ["i", "v"], (F.col("t") / 997).cast("long"), heavy=h) for h in (None, hot))
    prev = {}
    want = {}
    for key, t, i, v in sorted((r for r in data if r[0] is not None), key=lambda r: (r[0], r[1], r[2])):
        want[i] = prev.get(key)
        prev[key] = i
    assert {r.i: r.prev_i for r in got.collect()} == {r.i: r.prev_i for r in split.collect()} == want


def test_heavy_keys(spark, sf01):
    from ledgerflow.plans import inputs

    found = {r.account for r in inputs.heavy_keys(spark, sf01, inputs.ATM_EVENTS, "account", 1000).collect()}
    assert "4406120037" in found and len(found) < 20
    assert inputs.heavy_keys(spark, sf01, inputs.ATM_EVENTS).count() == 0


def test_bucket_width_does_not_change_results(spark, sf001):
    from collections import Counter

    from ledgerflow.plans import batch

    for query in (batch.balance_changelog, batch.typed_balances_from_state, batch.impossible_travel):
        wide = Counter(map(tuple, query(spark, sf001).collect()))
        narrow = Counter(map(tuple, query(spark, sf001, bucket_seconds=60).collect()))
        assert wide == narrow, query.__name__
