"""Writing jobs: side outputs hold exactly their rows, reruns change nothing, restarts finish the
work, merges and upserts are idempotent, keyed logs keep keys together and in order."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.operators import tables
from ledgerflow.operators.decode import decode_atm_state
from ledgerflow.plans import batch, inputs, jobs
from ledgerflow.plans.outputs import committed_paths, keyed_log, latest_version, read_committed
from ledgerflow.sources.logs import read_log
from tests.logs import event, log_df


def _same(a, b) -> bool:
    cols = a.columns
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*cols).collect()))


def _listing(root: str) -> dict[str, float]:
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            p = os.path.join(d, f)
            out[p] = os.path.getmtime(p)
    return out


def test_sql_event_flow_outputs_and_rerun(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "flow")
    got = jobs.sql_event_flow(spark, sf001, out)
    assert _same(got, batch.account_balances(spark, sf001))
    split = read_committed(spark, f"{out}/split")
    assert _same(split.select("branch", "partition", "offset", "key", "account", "timestamp", "amount", "atm"),
                 batch.split_atm_events(spark, sf001))
    legs = read_committed(spark, f"{out}/ledger")
    assert _same(legs.select(*batch.atm_ledger(spark, sf001).columns), batch.atm_ledger(spark, sf001))
    by_atm = read_committed(spark, f"{out}/by_atm")
    assert _same(by_atm.select("partition", "offset", "atm_key", "old_key", "account", "timestamp",
                               "withdrawn", "deposit"), batch.rekey_by_atm(spark, sf001))
    quarantine = read_committed(spark, f"{out}/quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert _same(quarantine, batch.atm_event_quarantine_query(spark, sf001))
    # every written balance record is keyed by its account
    bal = read_committed(spark, f"{out}/balances")
    assert bal.filter(F.col("key") != F.col("account")).count() == 0

    before = _listing(out)
    again = jobs.sql_event_flow(spark, sf001, out)
    assert _listing(out) == before
    assert _same(again, got)


def test_restart_after_partial_run(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "typed")
    started = jobs._out(spark, out, "typed_event_app", sf001, inputs.TYPED_EVENTS, inputs.ACCOUNT_STATE)
    jobs._stage_typed(spark, sf001, started)      # the run stopped after its first output
    got = jobs.typed_event_app(spark, sf001, out)
    assert _same(got, batch.typed_balances_from_state(spark, sf001))
    final = jobs.typed_app_final_state(spark, sf001, out)
    assert _same(final, batch.typed_final_balances(spark, sf001))
    by_atm = read_committed(spark, f"{out}/by_atm")
    assert _same(by_atm.select("partition", "offset", "key", "id", "timestamp", "withdrawn", "deposit"),
                 batch.rekey_by_atm_typed(spark, sf001))
    quarantine = read_committed(spark, f"{out}/quarantine")
    checked = batch.validate_typed_events(spark, sf001)
    assert quarantine.count() == checked.filter(~F.col("valid") | F.col("key").isNull()).count()


def test_merge_is_idempotent(spark, sf001, scratch_dir):
    got = jobs.merge_daily_balances(spark, sf001, os.path.join(scratch_dir, "merge"))
    assert _same(got, batch.account_balances(spark, sf001))


def test_merge_reads_only_what_the_log_gained(spark, sf001, scratch_dir):
    out, tables_dir = os.path.join(scratch_dir, "merge"), os.path.join(scratch_dir, "tables")
    log = read_log(spark, sf001, "atm_event_log")
    early = F.col("record_time") < F.lit("2026-03-12")
    path = f"{tables_dir}/atm_event_log.parquet"
    log.where(early).write.parquet(path)
    for cutoff in ("2026-03-05T00:00:00Z", "2026-03-09T00:00:00Z"):
        assert _same(jobs.merge_daily_balances(spark, tables_dir, out, cutoff), batch.account_balances(spark, tables_dir))
    before = latest_version(spark, f"{out}/balances")
    # the log grows, and a copy of a merged record lands late
    log.where(~early).unionByName(log.where(early).limit(1)).write.mode("append").parquet(path)
    assert _same(jobs.merge_daily_balances(spark, tables_dir, out), batch.account_balances(spark, sf001))
    after = latest_version(spark, f"{out}/balances")
    assert before.version == 1 and after.version == 3 and after.batches[:2] == before.batches
    jobs.merge_daily_balances(spark, tables_dir, out, "2026-03-02T00:00:00Z")
    assert latest_version(spark, f"{out}/balances") == after


def test_upsert_is_idempotent(spark, sf001, scratch_dir):
    got = jobs.upsert_atm_master(spark, sf001, os.path.join(scratch_dir, "upsert"))
    assert _same(got, batch.atm_master_current(spark, sf001))


def test_partition_by_key(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "parts")
    got = jobs.partition_by_key(spark, sf001, out)
    assert got.count() == batch.atm_ledger(spark, sf001).count()
    per_key = got.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("out_partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    assert {r.out_partition for r in got.select("out_partition").distinct().collect()} <= set(range(6))
    # the files of each output partition, read in file-name order, are in record order
    import glob

    import pyarrow.parquet as pq

    data = committed_paths(spark, f"{out}/ledger")[0].removeprefix("file:")
    folders = sorted(glob.glob(f"{data}/out_partition=*"))
    assert folders
    for folder in folders:
        rows = []
        for f in sorted(glob.glob(f"{folder}/*.parquet")):
            t = pq.read_table(f, columns=["record_time", "partition", "offset", "leg"])
            rows += list(zip(*(t.column(c).to_pylist() for c in t.column_names)))
        assert rows == sorted(rows)


def test_compaction_law(spark, sf001):
    compacted = jobs.compact_atm_changelog(spark, sf001)
    assert compacted.count() == read_log(spark, sf001, "atm_state_log").select("key").distinct().count()
    on_output = tables.atm_master_current(decode_atm_state(compacted))
    on_input = tables.atm_master_current(decode_atm_state(read_log(spark, sf001, "atm_state_log")))
    assert _same(on_output, on_input)


def test_quarantining_validators(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ledger_check")
    got = jobs.validate_ledger_log(spark, sf001, out)
    assert _same(got, batch.validate_ledger_log_query(spark, sf001))
    assert read_committed(spark, f"{out}/quarantine").count() == got.filter(~F.col("valid")).count()


def test_outputs_follow_a_log_that_grows(spark, scratch_dir):
    tables, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    path = os.path.join(tables, "atm_event_log.parquet")
    for n, saldo in enumerate([20, 40, 60]):
        log_df(spark, [(0, 2 * n + i, 1_773_000_000_000 + n * 1_000_000_000, "a", event("a", i, deposit=(10, "x")))
                       for i in range(2)]).write.mode("append").parquet(path)
        for job in (jobs.sql_event_flow, jobs.merge_daily_balances):
            folder = f"{out}/{job.__name__}"
            assert [r.saldo for r in job(spark, tables, folder).collect()] == [saldo]
            assert [r.saldo for r in job(spark, tables, folder).collect()] == [saldo]
    attempts = [f for f in os.listdir(f"{out}/sql_event_flow/ledger") if f.startswith("attempt-")]
    assert len(attempts) == 3   # one for each state of the log, none for the runs that changed nothing


def test_values_of_a_keyed_log_are_not_shuffled(spark):
    rows = spark.range(20).selectExpr("cast(id % 3 as string) as key", "id as n")
    log = keyed_log(rows, F.col("key"), F.concat_ws("-", "key", "n"), order=["n"], partitions=2)
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("concat_ws") < plan.index("RepartitionByExpression")
    assert {(r.key, r.value) for r in log.collect()} == {(str(i % 3), f"{i % 3}-{i}") for i in range(20)}
