"""Streamed applications equal their batch versions after a stop, a replayed batch, a grown log, late
records and merged state, and their subscribers get every row once."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerflow.operators import balances, decode, enrich, ledger, tables, typed
from ledgerflow.streaming import commits, flows
from tests.logs import event, log_df, ts, typed_event
from tests.test_streaming import BASE, HOUR, _all, _drop_last_commit, _land, _late_files


@pytest.fixture(autouse=True)
def fold_often(monkeypatch):
    monkeypatch.setattr(commits, "FOLD_EVERY", 2)


def _bag(df, *cols):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _run_with_stop(spark, files, source, start):
    """Half of the files, a batch that ran but was not recorded, then the other half."""
    half = len(files) // 2
    _land(spark, files[:half], source)
    first = start()
    first.awaitTermination()
    _drop_last_commit(source.replace("source", "checkpoint"))
    _land(spark, files, source, start=half)
    start().awaitTermination()


def test_event_flow(spark, scratch_dir):
    files = [[(p, o, t, k, event(k, o, deposit=(n, "qx1")) if n % 3 else event(k, o, withdrawn=(-n, "b"))) for p, o, t, k, n in recs]
             for recs in _late_files()]
    files[1] += [(0, 40_000, BASE, "h", "{cut off"), (0, 32_768, BASE, None, event(None, 1, (-5, "x"), (7, "y"))), (7, 0, BASE, "z", None)]
    files[3] += [files[1][-1], files[1][-2], files[1][-2]]
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("source", "out", "checkpoint"))
    _run_with_stop(spark, files, source, lambda: flows.start_event_flow(spark, source, out, ck, max_files_per_trigger=1))

    log = _all(spark, files).dropDuplicates(["partition", "offset"])
    events = decode.decode_atm_events(log)
    legs = ledger.atm_ledger(events)
    assert _bag(flows.read_event_logs(spark, out), "log", "partition", "offset", "key", "old_key", "account", "timestamp", "withdrawn", "deposit") == \
        _bag(flows.event_logs(events))
    by_branch = Counter(r.log for r in flows.read_event_logs(spark, out).collect())
    assert by_branch["withdrawals"] + by_branch["deposits"] == legs.count() and by_branch["by_atm"] == events.count()
    assert _bag(commits.read_output(spark, out, "ledger", legs.schema.simpleString()[7:-1].replace(":", " ")), *legs.columns) == _bag(legs, *legs.columns)
    assert _bag(flows.read_flow_balances(spark, out), "account", "saldo") == _bag(balances.account_balances(legs), "account", "saldo")
    bad = commits.read_output(spark, out, "quarantine", "partition int, offset bigint, value string, reason string")
    assert _bag(bad) == Counter({(0, 40_000, "{cut off", "not_json"): 1, (7, 0, None, "null_value"): 1})


def test_subscribers_get_every_row_once(spark, scratch_dir):
    files = [[(p, o, t, k, event(k, o, deposit=(n, "qx1"))) for p, o, t, k, n in recs] for recs in _late_files()]
    source, out, ck, sub = (os.path.join(scratch_dir, d) for d in ("source", "out", "checkpoint", "sub"))
    delivered = {}

    def deliver(rows, number):
        delivered[number] = [tuple(r) for r in rows.where("log = 'by_atm'").select("partition", "offset").collect()]

    for first, last in ((0, 1), (1, 4)):
        _land(spark, files[:last], source, start=first)
        flows.start_event_flow(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
        # what a stopped writer left behind without a marker is never delivered
        flows.read_event_logs(spark, out).write.parquet(f"{out}/data/unfinished-{last}/logs")
        commits.start_subscription(spark, out, "logs", flows.EVENT_LOGS, deliver, sub).awaitTermination()
    assert len(delivered) == 2
    want = Counter((p, o) for p, o in {r[:2] for f in files for r in f})
    assert Counter(r for rows in delivered.values() for r in rows) == want


def test_typed_app_starts_from_the_stored_state_once(spark, scratch_dir):
    files = [[(p, o, t, k, typed_event(k, o, deposit=(n, "qx1")) if n % 3 else typed_event(k, o, withdrawn=(n, "b"))) for p, o, t, k, n in recs]
             for recs in _late_files()]
    files[0] += [(0, 700, BASE, None, typed_event("n", 1, deposit=(9, "x"))), (0, 701, BASE, "h", {"id": "h"})]
    stored = [(0, 0, 1, "h", {"id": "old", "saldo": 1000}), (0, 1, 2, "quiet", {"id": "q", "saldo": 5}), (0, 2, 3, "a", {"id": "a", "saldo": 50}),
              (0, 3, 4, "a", None), (0, 4, 5, "gone", None)]
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("source", "out", "checkpoint"))
    starts = []

    def start():
        # at the second start the state log also holds what the first run appended
        grown = stored + [(1, len(starts), BASE, "h", {"id": "h", "saldo": 77})] * len(starts)
        starts.append(1)
        return flows.start_typed_app(spark, source, decode.decode_account_state(log_df(spark, grown)), out, ck, max_files_per_trigger=1)

    _run_with_stop(spark, files, source, start)
    state = decode.decode_account_state(log_df(spark, stored))
    checked = decode.validate_typed_events(_all(spark, files).dropDuplicates(["partition", "offset"]))
    want = typed.typed_final_balances(checked.where("valid"), tables.stored_account_state(state))
    assert _bag(flows.current_typed_state(spark, state, out), "key", "saldo") == _bag(want, "key", "saldo")
    appended = flows.read_typed_state(spark, out)
    assert _bag(appended, "partition", "offset") == _bag(checked.where("valid and key is not null"), "partition", "offset")
    by_atm = ledger.rekey_by_atm_typed(checked.where("valid"))
    assert _bag(commits.read_output(spark, out, "by_atm", flows.TYPED_BY_ATM), *by_atm.columns) == _bag(by_atm, *by_atm.columns)
    bad = commits.read_output(spark, out, "quarantine", "partition int, offset bigint, reason string")
    assert {r.offset: r.reason for r in bad.collect()} == {700: "null_key", 701: checked.where("offset = 701").first().reason}


def test_master_changes_fold_to_the_current_table(spark, scratch_dir):
    atm = lambda zip_code: {"zip": zip_code, "city": "C", "coordinate": {"latitude": 1.5, "longitude": 2}}
    files = [[(0, 0, BASE + HOUR, "ATM-1", atm("1")), (0, 1, BASE + 2 * HOUR, "ATM-1", atm("1")), (0, 2, BASE + 3 * HOUR, "ATM-2", atm("2"))],
             [(0, 3, BASE + 4 * HOUR, "ATM-2", None), (0, 4, BASE + 4 * HOUR, "ATM-3", "[1]"), (0, 1, BASE + 2 * HOUR, "ATM-1", atm("1"))],
             [(1, 0, BASE, "ATM-1", atm("late")), (0, 5, BASE + 5 * HOUR, "never", None)], [(0, 3, BASE + 4 * HOUR, "ATM-2", None)]]
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("source", "out", "checkpoint"))
    _run_with_stop(spark, files, source, lambda: flows.start_master_changes(spark, source, out, ck, max_files_per_trigger=1))
    changes = flows.read_master_changes(spark, out)
    assert _bag(changes, "partition", "offset", "removed") == Counter({(0, 0, False): 1, (0, 1, False): 1, (0, 2, False): 1, (0, 3, True): 1,
                                                                      (0, 5, True): 1, (1, 0, False): 1})
    folded = tables.latest_per_key(changes, "id", ["removed", *tables.MASTER_COLUMNS]).where("not removed").drop("removed")
    assert _bag(folded) == _bag(tables.atm_master_current(decode.decode_atm_state(_all(spark, files))))


def test_state_of_dense_records_is_small(spark):
    rows = spark.range(1_000_000).selectExpr("0 as partition", "id as offset")
    from pyspark.sql import functions as F

    found = rows.groupBy("partition", F.bitmap_bucket_number("offset")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"))
    assert found.agg(F.sum(F.length("offsets"))).first()[0] < 150_000


def test_legs_keep_the_master_version_of_their_time(spark, scratch_dir):
    """Master records land before, with and long after the legs they hold for."""
    files = [[(p, o, t, k, event(k, o, deposit=(n, "qx1" if n % 3 else "b"))) for p, o, t, k, n in recs] for recs in _late_files()]
    day, atm = 24 * HOUR, lambda zip_code: {"zip": zip_code, "city": "C"}
    master = [[(0, 0, BASE - 6 * day, "ATM-QX1", atm("1"))],
              [(0, 1, BASE + day, "ATM-QX1", atm("2")), (0, 5, BASE, "ATM-B", "[1]")],
              [(1, 0, BASE - 3 * day, "ATM-QX1", None), (1, 1, BASE - 9 * day, "ATM-B", atm("3")), (0, 1, BASE + day, "ATM-QX1", atm("2"))],
              [(1, 2, BASE - 2 * day, "ATM-QX1", atm("4")), (0, 2, BASE + day, "ATM-QX1", atm("5"))]]
    source, late, out, ck = (os.path.join(scratch_dir, d) for d in ("source", "late", "out", "checkpoint"))

    def start():
        return flows.start_asof_enrichment(spark, source, late, out, ck, max_files_per_trigger=1)

    _land(spark, master[:2], late)
    parts = iter([master[2:]])

    def start_grown():
        if os.path.exists(ck):
            _land(spark, next(parts), os.path.join(late, "more"))
        return start()

    _run_with_stop(spark, files, source, start_grown)
    # once more, with master records alone
    _land(spark, [[(2, 0, BASE - 4 * day, "ATM-B", atm("6"))]], os.path.join(late, "last"))
    start().awaitTermination()

    legs = ledger.atm_ledger(decode.decode_atm_events(_all(spark, files).dropDuplicates(["partition", "offset"])))
    state = decode.decode_atm_state(_all(spark, [*master, [(2, 0, BASE - 4 * day, "ATM-B", atm("6"))]]).dropDuplicates(["partition", "offset"]))
    want = enrich.enrich_transactions_asof(legs, tables.atm_master_history(state))
    got = flows.read_asof_enrichment(spark, out)
    assert got.columns == want.columns and _bag(got) == _bag(want)
    assert len({r.city for r in want.collect()}) > 4
    delivered = commits.read_output(spark, out, "enriched", flows.ENRICHED)
    assert _bag(delivered.where("not correction"), "partition", "offset", "leg") == _bag(want, "partition", "offset", "leg")
    assert delivered.where("correction").count() > 0


def _spells(records, days, clock):
    """Quiet spells by walking through each account's legs."""
    found = Counter()
    for account in {r[3] for r in records}:
        legs = sorted((r[2], r[4]) for r in records if r[3] == account)
        for n, (time, _) in enumerate(legs):
            after = legs[n + 1][0] if n + 1 < len(legs) else None
            if (after or clock) - time > days * 24 * HOUR:
                found[account, ts(time), sum(a for _, a in legs[:n + 1]), after and ts(after), ((after or clock) - time) // (24 * HOUR)] += 1
    return found


def test_quiet_accounts_are_raised_cleared_and_corrected(spark, scratch_dir):
    day = 24 * HOUR
    files = [[(0, 0, BASE, "a", 5), (0, 1, BASE, "a", 6), (0, 2, BASE + day, "b", 7), (0, 3, BASE + day, "exact", 1)],
             [(0, 4, BASE + 8 * day, "exact", 1), (0, 5, BASE + 8 * day, "c", 2)],       # a goes quiet without a record of its own
             [(0, 6, BASE + 12 * day, "a", -3), (0, 7, BASE + 12 * day + 1, "c", 4)],    # a is cleared, b raised
             [(1, 0, BASE + 5 * day, "a", 100), (1, 1, BASE + 2 * day, "b", 50), (0, 0, BASE, "a", 5)]]  # late legs and a copy
    records = list({r[:2]: r for f in files for r in f}.values())
    landed = [[(p, o, t, k, event(k, t, deposit=(n, "x")) if n > 0 else event(k, t, withdrawn=(n, "x"))) for p, o, t, k, n in f] for f in files]
    landed.append([(0, 9, BASE + 30 * day, "a", "{cut off")])  # unreadable, yet it moves the clock
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("source", "out", "checkpoint"))
    _run_with_stop(spark, landed, source, lambda: flows.start_dormancy(spark, source, out, ck, max_files_per_trigger=1))
    got = flows.read_quiet_spells(spark, out)
    assert _bag(got, "account", "last_leg", "saldo", "cleared_at", "idle_days") == _spells(records, 7, BASE + 30 * day)

    changes = flows.read_dormancy_changes(spark, out).collect()
    told = [(r.number, r.account, r.change) for r in sorted(changes, key=lambda r: (r.number, r.account, r.last_leg))]
    assert told[:3] == [(1, "a", "raised"), (2, "a", "cleared"), (2, "b", "raised")]
    assert (3, "a", "revoked") in told and (3, "b", "revoked") in told
    last = {(r.account, r.last_leg): r for r in sorted(changes, key=lambda r: r.number)}
    assert Counter((r.account, r.last_leg, r.saldo, r.cleared_at) for r in last.values() if r.change != "revoked") == \
        _bag(got, "account", "last_leg", "saldo", "cleared_at")

    _land(spark, [landed[0]], os.path.join(source, "again"))
    with pytest.raises(Exception, match="started with 7 days"):
        flows.start_dormancy(spark, source, out, ck, days=3).awaitTermination()
