"""Streams over small logs landed in several files equal the batch results, also across a stop,
a restart from the checkpoint and a re-executed micro-batch."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

from ledgerflow.operators import balances, decode, ledger, typed
from ledgerflow.plans.outputs import committed_paths
from ledgerflow.streaming import jobs as S
from ledgerflow.streaming import state
from tests.logs import event, log_df, typed_event

HOUR = 3_600_000
# Record times start in March 2026; a stream's first watermark is the epoch itself.
BASE = 1_772_409_600_000


def _atm_files():
    """Three landing files; the hot account 'h' has events in each, one record lands twice."""
    files = []
    for f in range(3):
        recs = []
        for i in range(12):
            off = f * 100 + i
            acct = "h" if i % 2 == 0 else f"a{i % 5}"
            amount = (i + 1) * 10
            v = (event(acct, off, withdrawn=(-amount, "qx1")) if i % 3 == 0
                 else event(acct, off, deposit=(amount, "qx2")))
            recs.append((i % 2, off, BASE + f * HOUR + i * 1000, acct, v))
        recs.append((0, f * 100 + 99, BASE + f * HOUR + 50_000, "h", "{cut off"))
        files.append(recs)
    files[2].append(files[1][0])   # a landing copy that arrives one file later
    return files


def _typed_files():
    files = []
    for f in range(3):
        recs = []
        for i in range(10):
            off = f * 100 + i
            key = "h" if i % 2 == 0 else f"k{i % 3}"
            v = (typed_event(key, off, withdrawn=(i + 1, "x")) if i % 4 == 0
                 else typed_event(key, off, deposit=(10 * (i + 1), "y")))
            recs.append((i % 2, off, BASE + f * HOUR + i * 1000, key, v))
        recs.append((1, f * 100 + 50, BASE + f * HOUR + 60_000, "h", {"id": "h", "timestamp": 1}))
        files.append(recs)
    files[2].append(files[0][3])
    return files


def _land(spark, files, source, start=0):
    for n, recs in enumerate(files[start:], start):
        log_df(spark, recs).coalesce(1).write.parquet(os.path.join(source, f"file-{n:03d}"))


def _all(spark, files):
    return log_df(spark, [r for f in files for r in f])


def _counter(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_typed_stream_restart_and_replay(spark, scratch_dir):
    files = _typed_files()
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("src", "out", "ck"))
    _land(spark, files[:2], source)
    S.start_typed_balances(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
    _drop_last_commit(ck)            # as if the job died after writing its last batch
    _land(spark, files, source, start=2)
    S.start_typed_balances(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()

    got = S.read_parquet_output(spark, out, S.TYPED_SCHEMA)
    all_log = _all(spark, files).dropDuplicates(["partition", "offset"])
    want = typed.typed_running_balance(decode.valid_typed_events(all_log))
    cols = ["partition", "offset", "key", "id", "saldo"]
    assert _counter(got, cols) == _counter(want, cols)


def test_ledger_sink_restart_and_replay(spark, scratch_dir):
    files = _atm_files()
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("src", "out", "ck"))
    _land(spark, files[:2], source)
    S.start_ledger_sink(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
    _drop_last_commit(ck)
    _land(spark, files, source, start=2)
    S.start_ledger_sink(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
    got = S.read_ledger(spark, out)
    want = ledger.atm_ledger(decode.decode_atm_events(_all(spark, files))).dropDuplicates(ledger.LEG_ID)
    assert _counter(got, ledger.LEDGER_COLUMNS) == _counter(want, ledger.LEDGER_COLUMNS)


def test_balance_table_and_subscription(spark, scratch_dir):
    files = _atm_files()
    source = os.path.join(scratch_dir, "src")
    _land(spark, files, source)
    table = os.path.join(scratch_dir, "table")
    S.start_balance_table(spark, source, table, os.path.join(scratch_dir, "ck1"),
                          max_files_per_trigger=1).awaitTermination()
    legs = ledger.atm_ledger(decode.decode_atm_events(_all(spark, files))).dropDuplicates(ledger.LEG_ID)
    assert _counter(S.read_balance_table(spark, table), ["account", "saldo"]) == _counter(
        balances.account_balances(legs), ["account", "saldo"])
    assert len(committed_paths(spark, f"{table}/changelog/batch=*")) >= 3
    # folding the changelog into a snapshot changes nothing a reader sees
    before = _counter(S.read_balance_table(spark, table), ["account", "saldo"])
    assert S.snapshot_balance_table(spark, table) >= 2
    assert _counter(S.read_balance_table(spark, table), ["account", "saldo"]) == before

    sub = os.path.join(scratch_dir, "sub")
    S.start_account_subscription(spark, source, sub, os.path.join(scratch_dir, "ck2"), "h",
                                 max_files_per_trigger=1).awaitTermination()
    got = S.read_parquet_output(spark, sub, S.SUBSCRIPTION_SCHEMA)
    want = balances.balance_changelog(legs).filter("account = 'h'")
    cols = ["partition", "offset", "leg", "account", "saldo"]
    assert _counter(got, cols) == _counter(want, cols)


def test_velocity_alerts_stream(spark, scratch_dir):
    from ledgerflow.operators import activity

    files = _atm_files()
    source = os.path.join(scratch_dir, "src")
    _land(spark, files, source)
    alerts = os.path.join(scratch_dir, "alerts")
    S.start_velocity_alerts(spark, source, alerts, os.path.join(scratch_dir, "ck"),
                            max_files_per_trigger=1).awaitTermination()
    legs = ledger.atm_ledger(decode.decode_atm_events(_all(spark, files))).dropDuplicates(ledger.LEG_ID)
    want = activity.velocity_alerts(activity.windowed_activity(legs))
    cols = ["account", "window_start", "window_end", "movements", "total"]
    assert _counter(S.read_velocity_alerts(spark, alerts), cols) == _counter(want, cols)


def test_feedback_balances_lose_updates_within_a_batch(spark, scratch_dir):
    # two files: key 'k' deposits 10 and 20 in the first, 5 in the second; stored state is 100
    files = [[(0, 0, BASE, "k", typed_event("k", 1, deposit=(10, "x"))),
              (0, 1, BASE + 1, "k", typed_event("k", 2, deposit=(20, "x")))],
             [(0, 2, BASE + HOUR, "k", typed_event("k", 3, deposit=(5, "x")))]]
    source = os.path.join(scratch_dir, "src")
    _land(spark, files, source)
    state = decode.decode_account_state(log_df(spark, [(0, 0, 1, "k", {"id": "k", "saldo": 100})]))
    out = os.path.join(scratch_dir, "out")
    S.start_typed_balances_with_feedback(spark, source, state, out, os.path.join(scratch_dir, "ck"),
                                         max_files_per_trigger=1).awaitTermination()
    got = {r.offset: r.saldo for r in S.read_feedback_balances(spark, out).collect()}
    # both events of the first batch see 100; the second batch sees the last write, 120
    assert got == {0: 110, 1: 120, 2: 125}


def test_ledger_subscription_delivers_committed_legs(spark, scratch_dir):
    files = _atm_files()
    source, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _land(spark, files, source)
    S.start_ledger_sink(spark, source, out, os.path.join(scratch_dir, "ck1"),
                        max_files_per_trigger=1).awaitTermination()
    sub = os.path.join(scratch_dir, "sub")
    q = (S.subscribe_ledger(spark, out).writeStream.format("parquet").option("path", sub)
         .option("checkpointLocation", os.path.join(scratch_dir, "ck2")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert _counter(S.read_ledger(spark, sub), ledger.LEDGER_COLUMNS) == _counter(
        S.read_ledger(spark, out), ledger.LEDGER_COLUMNS)


def test_balance_table_snapshot_then_more_batches(spark, scratch_dir):
    files = _atm_files()
    source, table, ck = (os.path.join(scratch_dir, d) for d in ("src", "table", "ck"))
    _land(spark, files[:2], source)
    S.start_balance_table(spark, source, table, ck, max_files_per_trigger=1).awaitTermination()
    S.snapshot_balance_table(spark, table)
    _land(spark, files, source, start=2)
    S.start_balance_table(spark, source, table, ck, max_files_per_trigger=1).awaitTermination()
    legs = ledger.atm_ledger(decode.decode_atm_events(_all(spark, files))).dropDuplicates(ledger.LEG_ID)
    assert _counter(S.read_balance_table(spark, table), ["account", "saldo"]) == _counter(
        balances.account_balances(legs), ["account", "saldo"])


def test_changes_limit_ends_a_running_subscription(spark, scratch_dir):
    files = _atm_files()
    source, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _land(spark, files, source)
    q = S.start_changes_limit(spark, source, out, os.path.join(scratch_dir, "ck"), limit=5,
                              max_files_per_trigger=1, trigger={"processingTime": "1 second"})
    delivered = S.stop_when_delivered(q, spark, out, 5, poll_seconds=0.5, max_wait_seconds=120)
    assert delivered == 5
    assert not q.isActive


def _late_files():
    """Log partition 1 lands days behind partition 0, over four files, with copies of old records."""
    files = []
    for f in range(4):
        recs = []
        for i in range(6):
            behind = 5 * 24 * HOUR if i % 2 else 0
            recs.append((i % 2, f * 10 + i, BASE + 24 * HOUR * f - behind, "h" if i < 4 else "a", 10 * f + i + 1))
        files.append(recs)
    files[3] += [files[0][0], files[0][1]]
    return files


def test_records_that_land_days_late_all_count(spark, scratch_dir):
    atm = [[(p, o, t, k, event(k, o, deposit=(n, "qx1"))) for p, o, t, k, n in recs] for recs in _late_files()]
    source, out, table, sub = (os.path.join(scratch_dir, d) for d in ("src", "out", "table", "sub"))
    _land(spark, atm, source)
    S.start_ledger_sink(spark, source, out, f"{out}-ck", max_files_per_trigger=1).awaitTermination()
    S.start_balance_table(spark, source, table, f"{table}-ck", max_files_per_trigger=1).awaitTermination()
    S.start_account_subscription(spark, source, sub, f"{sub}-ck", "h", max_files_per_trigger=1).awaitTermination()
    legs = ledger.atm_ledger(decode.decode_atm_events(_all(spark, atm))).dropDuplicates(ledger.LEG_ID)
    assert _counter(S.read_ledger(spark, out), ledger.LEDGER_COLUMNS) == _counter(legs, ledger.LEDGER_COLUMNS)
    assert _counter(S.read_balance_table(spark, table), ["account", "saldo"]) == _counter(
        balances.account_balances(legs), ["account", "saldo"])
    delivered = S.read_parquet_output(spark, sub, S.SUBSCRIPTION_SCHEMA)
    assert _counter(delivered, ledger.LEG_ID) == _counter(legs.filter("account = 'h'"), ledger.LEG_ID)


def test_typed_events_that_land_days_late_all_count(spark, scratch_dir):
    typed_log = [[(p, o, t, k, typed_event(k, o, deposit=(n, "qx1"))) for p, o, t, k, n in recs] for recs in _late_files()]
    source, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _land(spark, typed_log, source)
    S.start_typed_balances(spark, source, out, f"{out}-ck", max_files_per_trigger=1).awaitTermination()
    got = S.read_parquet_output(spark, out, S.TYPED_SCHEMA)
    events = _all(spark, typed_log).dropDuplicates(["partition", "offset"])
    assert _counter(got, ["partition", "offset"]) == _counter(events, ["partition", "offset"])
    final = got.groupBy("key").agg({"saldo": "max"})   # deposits only, so the last balance is the highest
    want = typed.typed_running_balance(decode.valid_typed_events(events)).groupBy("key").agg({"saldo": "max"})
    assert _counter(final, final.columns) == _counter(want, want.columns)


def test_running_totals_of_many_keys_share_few_state_entries(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(state, "KEY_GROUPS", 4)
    files = [[(0, f * 100 + i, BASE + f * HOUR + i, f"k{i % 40}", typed_event("x", i, deposit=(1 + i, "y"))) for i in range(80)]
             for f in range(2)]
    source, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _land(spark, files, source)
    query = S.start_typed_balances(spark, source, out, f"{out}-ck", max_files_per_trigger=1)
    query.awaitTermination()
    totals = next(o for o in query.lastProgress["stateOperators"] if "WithState" in o["operatorName"] or "flatMap" in o["operatorName"])
    assert 0 < totals["numRowsTotal"] <= 4
    want = typed.typed_running_balance(decode.valid_typed_events(_all(spark, files)))
    cols = ["partition", "offset", "key", "id", "saldo"]
    assert _counter(S.read_parquet_output(spark, out, S.TYPED_SCHEMA), cols) == _counter(want, cols)


def test_small_micro_batches_with_many_keys_take_few_calls(spark, scratch_dir):
    records = [(0, i, BASE + i, f"k{i}", typed_event("x", i, deposit=(1 + i, "y"))) for i in range(600)]
    source, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _land(spark, [records], source)
    query = S.start_typed_balances(spark, source, out, f"{out}-ck")
    query.awaitTermination()
    totals = next(o for o in query.recentProgress[0]["stateOperators"] if "WithState" in o["operatorName"])
    assert totals["numRowsUpdated"] <= 128
    assert {(r.key, r.saldo) for r in S.read_parquet_output(spark, out, S.TYPED_SCHEMA).collect()} == {(f"k{i}", 1 + i) for i in range(600)}


def test_commits_store_what_changed_in_the_state(spark, scratch_dir):
    source, checkpoint = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ck")
    _land(spark, _atm_files(), source)
    S.start_ledger_sink(spark, source, os.path.join(scratch_dir, "out"), checkpoint, max_files_per_trigger=1).awaitTermination()
    assert list(Path(checkpoint, "state").rglob("*.changelog"))


def test_state_has_few_partitions_for_each_core(spark, scratch_dir):
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("src", "out", "ck"))
    _land(spark, _atm_files()[:1], source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        S.start_ledger_sink(spark, source, out, ck).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [f for f in os.listdir(os.path.join(ck, "state", "0")) if f.isdigit()]
    assert len(stores) == S.STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
