"""Physical plans keep the properties the queries rely on at scale."""

from __future__ import annotations

from ledgerflow.operators import decode
from ledgerflow.operators.joins import sized_broadcast
from ledgerflow.plans import batch
from ledgerflow.sources.logs import read_log, spread_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_parsed_once_per_record(spark, sf01):
    plan = _plan(batch.account_balances(spark, sf01))
    assert plan.count("from_json(") == 1


def test_typed_records_are_checked_once(spark, sf01):
    plan = _plan(decode.validate_typed_events(read_log(spark, sf01, "typed_event_log")).filter("valid"))
    assert plan.count("jsonObjectKeys(") == 1
    assert plan.count("from_json(") == 1


def test_bounds_reach_the_scan(spark, sf01):
    assert "LessThan(offset,1000)" in _plan(batch.replay_log_range(spark, sf01))
    assert "LessThanOrEqual(record_time" in _plan(batch.account_balance_asof(spark, sf01))
    # only the envelope columns a query needs are read
    assert "ReadSchema: struct<partition:int,offset:bigint,value:string>" in _plan(
        batch.account_balances(spark, sf01))


def test_spread_only_when_under_partitioned(spark, sf01):
    log = read_log(spark, sf01, "atm_event_log", spread=False)
    assert "REPARTITION_BY_NUM" in _plan(spread_records(log))
    wide = log.repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread_records(wide) is wide


def test_running_sum_reads_its_input_once(spark, sf01):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(batch.balance_changelog(spark, sf01))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan
    assert plan.count("from_json(") == 1


def test_broadcast_only_below_the_size_limit(spark):
    small = spark.range(10)
    assert sized_broadcast(small, max_rows=10) is not small
    assert sized_broadcast(small, max_rows=9) is small
