"""Edge cases: where the SQL and typed rules disagree, strict decoding, changelogs, joins, windows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators import activity, balances, decode, enrich, ledger, reports, tables, typed
from ledgerflow.sources.logs import utc_instant
from tests.logs import event, log_df, rows, ts, typed_event

# (withdrawn, deposit, SQL ledger legs as (amount, atm), SQL new key, typed change or None)
PROFILE_CASES = [
    ((20, "1"), None, [], "1", -20),
    (None, (-30, "1"), [], "1", 30),
    ((0, "1"), None, [], "1", 0),
    ((-10, "1"), (40, "2"), [(-10, "ATM-1"), (40, "ATM-2")], "1", 40),
    (None, None, [], None, None),
    (None, (5, "x"), [(5, "ATM-X")], "x", 5),
    ((-10, None), (40, "2"), [(-10, "ATM-"), (40, "ATM-2")], None, None),
    ((None, "1"), None, [], "1", None),
]


@pytest.mark.parametrize("case", range(len(PROFILE_CASES)))
def test_sql_and_typed_profiles(spark, case):
    w, d, legs, new_key, change = PROFILE_CASES[case]
    events = decode.decode_atm_events(log_df(spark, [(0, 0, 5, "7", event("7", 5, w, d))]))
    got_legs = rows(ledger.atm_ledger(events), "amount", "atm")
    assert got_legs == sorted(legs, key=repr)
    assert [r.atm_key for r in ledger.rekey_by_atm(events).collect()] == [new_key]
    report = {r.offset: r.typed_change for r in reports.profile_disagreement_report(events).collect()}
    sql_change = sum(a for a, _ in legs)
    if change is None or change != sql_change:
        assert report == {0: change}
    else:
        assert report == {}

    tlog = log_df(spark, [(0, 0, 5, "7", typed_event("7", 5, w, d))])
    out = typed.typed_running_balance(decode.valid_typed_events(tlog))
    assert [r.saldo for r in out.collect()] == ([] if change is None else [change])


def test_strict_decoding(spark):
    log = log_df(spark, [
        (0, 0, 1, "a", '{"account": "a", "timestamp": 1, "withdrawn": {"amount": "200", "atm": "q"}}'),
        (0, 1, 1, "a", '{"account": "a", "timestamp": 1, "deposit": {"amount": -50.5, "atm": "q"}}'),
        (0, 2, 1, "a", '{"Account": "a", "timestamp": 1, "channel": "web"}'),
        (0, 3, 1, "a", '{"account": 12, "timestamp": "1", "deposit": "x"}'),
        (0, 4, 1, "a", '{"account": "a ", "timestamp": 1, "deposit": null, "memo": "' + "m" * 5000 + '"}'),
        (0, 5, 1, "a", '{"account": "a", "timestamp": 1, "withdr'),
        (0, 6, 1, "a", None),
        (0, 7, 1, "a", "[1, 2]"),
        (0, 8, 1, "a", ""),
    ])
    got = {r.offset: r for r in decode.decode_atm_events(log).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    assert got[0].withdrawn.amount is None and got[0].withdrawn.atm == "q"
    assert got[1].deposit.amount is None
    assert got[2].account is None and got[2].timestamp == 1
    assert got[3].account is None and got[3].timestamp is None and got[3].deposit is None
    assert got[4].account == "a " and got[4].deposit is None
    quarantine = {r.offset: r.reason for r in decode.atm_event_quarantine(log).collect()}
    assert quarantine == {5: "not_json", 6: "null_value", 7: "not_json", 8: "not_json"}


def test_typed_validation_reasons(spark):
    cases = {
        0: ('{"id": "a", "timestamp": 1, "deposit": {"amount": 5, "atm": "x"}}', None),
        1: ('{"id": "a", "timestamp": 1, "deposit": {"amount": 5, "atm": "x"}, "channel": "w"}',
            "unknown_field"),
        2: ('{"id": "a", "timestamp": 1, "deposit": {"amount": 5, "atm": "x", "fee": 1}}',
            "unknown_field"),
        3: ('{"timestamp": 1, "deposit": {"amount": 5, "atm": "x"}}', "missing_id"),
        4: ('{"id": 7, "timestamp": 1, "deposit": {"amount": 5, "atm": "x"}}', "missing_id"),
        5: ('{"id": "a", "timestamp": "1", "deposit": {"amount": 5, "atm": "x"}}', "missing_timestamp"),
        6: ('{"id": "a", "timestamp": 1, "withdrawn": null}', "no_transaction"),
        7: ('{"id": "a", "timestamp": 1, "deposit": {"amount": "5", "atm": "x"}}', "bad_transaction"),
        8: ('{"id": "a", "timestamp": 1, "deposit": {"amount": 5, "atm": null}}', "bad_transaction"),
        9: ('{"id": "a", "timestamp": 1, "deposit": {"amount": 5, "atm": "x"}, '
            '"withdrawn": {"amount": 2.5, "atm": "x"}}', "bad_transaction"),
        10: ('{"id": "a", "timestamp": 1', "not_json"),
        11: (None, "not_json"),
        12: ('{"Id": "a", "timestamp": 1, "deposit": {"amount": 5, "atm": "x"}}', "unknown_field"),
    }
    log = log_df(spark, [(0, o, 1, "k", v) for o, (v, _) in cases.items()])
    got = {r.offset: (r.valid, r.reason) for r in decode.validate_typed_events(log).collect()}
    assert got == {o: (reason is None, reason) for o, (_, reason) in cases.items()}


def test_ledger_log_validation_order(spark):
    ok = {"account": "a", "timestamp": 1, "amount": -5, "atm": "ATM-X", "transaction": "withdrawn"}
    cases = [
        (ok, None),
        ("{broken", "not_json"),
        ({**ok, "account": None}, "missing_account"),
        ({**ok, "timestamp": "1"}, "missing_timestamp"),
        ({**ok, "amount": None}, "missing_amount"),
        ({**ok, "atm": "ATM-"}, "bad_atm"),
        ({**ok, "transaction": "unknown"}, "bad_transaction"),
        ({**ok, "amount": 5}, "sign_mismatch"),
        ({**ok, "amount": 0}, "sign_mismatch"),
    ]
    log = log_df(spark, [(0, i, 1, "a", v) for i, (v, _) in enumerate(cases)])
    got = {r.offset: r.reason for r in decode.validate_ledger_log(log).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}


def _state(spark, records):
    return decode.decode_atm_state(log_df(spark, records))


def test_master_update_delete_reinsert(spark):
    coord = {"latitude": 46.0, "longitude": 8.9}
    state = _state(spark, [
        (0, 0, 100, "ATM-A", {"zip": "1", "city": "X", "coordinate": coord}),
        (0, 1, 200, "ATM-A", {"zip": "2", "city": "X", "coordinate": coord}),
        (0, 2, 300, "ATM-A", None),
        (0, 3, 400, "ATM-A", {"zip": "3", "city": "Y", "coordinate": None, "note": "x"}),
        (0, 4, 100, "ATM-B", {"zip": "9", "city": "Z", "coordinate": {"latitude": 1}}),
        (0, 5, 500, "ATM-B", None),
        (0, 6, 600, "ATM-B", "not json"),
    ])
    assert rows(tables.atm_master_current(state)) == [("ATM-A", "3", "Y", None, None)]
    at_250 = tables.atm_master_current(state, utc_instant("1970-01-01T00:00:00.250Z"))
    assert [r.zip for r in at_250.orderBy("id").collect()] == ["2", "9"]
    hist = rows(tables.atm_master_history(state), "id", "valid_from", "valid_to", "zip")
    assert hist == sorted([("ATM-A", ts(100), ts(200), "1"), ("ATM-A", ts(200), ts(300), "2"),
                           ("ATM-A", ts(400), None, "3"), ("ATM-B", ts(100), ts(500), "9")], key=repr)


def test_asof_enrichment_boundaries(spark):
    coord = {"latitude": 46.0, "longitude": 8.9}
    state = _state(spark, [
        (0, 0, 100, "ATM-A", {"zip": "1", "city": "X", "coordinate": coord}),
        (0, 1, 200, "ATM-A", {"zip": "2", "city": "X", "coordinate": coord}),
        (0, 2, 300, "ATM-A", None),
    ])
    legs = ledger.atm_ledger(decode.decode_atm_events(log_df(spark, [
        (1, 0, 50, "a", event("a", 50, deposit=(5, "a"))),     # before the first version
        (1, 1, 200, "a", event("a", 200, deposit=(5, "a"))),   # exactly at a change
        (1, 2, 250, "a", event("a", 250, deposit=(5, "a"))),
        (1, 3, 300, "a", event("a", 300, deposit=(5, "a"))),   # at the removal
    ])))
    got = {r.offset: r.city for r in enrich.enrich_transactions_asof(
        legs, tables.atm_master_history(state)).collect()}
    assert got == {0: " ", 1: "2 X", 2: "2 X", 3: " "}


def test_joins_unknown_atm_and_null_coordinates(spark):
    master = tables.atm_master_current(_state(spark, [
        (0, 0, 1, "ATM-A", {"zip": "1", "city": None, "coordinate": {"latitude": 45.997526,
                                                                      "longitude": 8.902032}}),
        (0, 1, 1, "ATM-B", {"zip": None, "city": "B", "coordinate": None}),
    ]))
    legs = ledger.atm_ledger(decode.decode_atm_events(log_df(spark, [
        (0, 0, 1, "a", event("a", 1, deposit=(5, "a"))),
        (0, 1, 1, "a", event("a", 1, deposit=(5, "b"))),
        (0, 2, 1, "a", event("a", 1, deposit=(5, "c"))),
        (0, 3, 1, "a", event("a", 1, deposit=(5, "a "))),
    ])))
    city = {r.offset: r.city for r in enrich.enrich_transactions(legs, master).collect()}
    assert city == {0: "1 ", 1: " B", 2: " ", 3: " "}
    dist = {r.offset: r.distance_km for r in enrich.atm_distance_from_point(legs, master).collect()}
    assert dist == {0: 0, 1: None}
    unknown = rows(enrich.unknown_atm_transactions(legs, master))
    assert unknown == [("ATM-A ", 1, 1, 5), ("ATM-C", 1, 1, 5)]


def test_distances_of_reference_atms(spark):
    master = tables.atm_master_current(_state(spark, [
        (0, 0, 1, "ATM-1", {"zip": "6982", "city": "Agno",
                            "coordinate": {"latitude": 45.997526, "longitude": 8.902032}}),
        (0, 1, 1, "ATM-2", {"zip": "6500", "city": "Bellinzona",
                            "coordinate": {"latitude": 46.196088, "longitude": 9.025576}}),
        (0, 2, 1, "ATM-3", {"zip": "3001", "city": "Bern",
                            "coordinate": {"latitude": 46.944854, "longitude": 7.436056}}),
    ]))
    legs = ledger.atm_ledger(decode.decode_atm_events(log_df(spark, [
        (0, i, 1, "a", event("a", 1, deposit=(5, str(i + 1)))) for i in range(3)])))
    got = {r.offset: r.distance_km for r in enrich.atm_distance_from_point(legs, master).collect()}
    assert got == {0: 0, 1: 24, 2: 153}


def _legs_at(spark, moves):
    """Legs of account 'a' from (record ms, signed amount) pairs."""
    recs = []
    for i, (ms, amount) in enumerate(moves):
        v = event("a", ms, withdrawn=(amount, "x")) if amount < 0 else event("a", ms, deposit=(amount, "x"))
        recs.append((0, i, ms, "a", v))
    return ledger.atm_ledger(decode.decode_atm_events(log_df(spark, recs)))


def test_window_edges_and_alerts(spark):
    start = 1_772_000_100_000 - (1_772_000_100_000 % 300_000)
    legs = _legs_at(spark, [(start, 50), (start + 299_999, 50), (start + 300_000, 500)])
    act = activity.windowed_activity(legs)
    assert rows(act, "window_start", "movements", "total") == [
        (ts(start), 2, 100), (ts(start + 300_000), 1, 500)]
    alerts = activity.velocity_alerts(act)
    assert rows(alerts, "window_start") == [(ts(start),)]

    assert activity.velocity_alerts(activity.windowed_activity(
        _legs_at(spark, [(start, 50), (start + 1, 49)]))).count() == 0
    pair = _legs_at(spark, [(start, -80), (start + 1, 80)])
    assert activity.velocity_alerts(activity.windowed_activity(pair)).count() == 1
    assert activity.velocity_alerts(activity.windowed_activity(pair, gross=False)).count() == 0


def test_daily_statement_and_changelog_laws(spark):
    day = 86_400_000
    legs = _legs_at(spark, [(day + 5, 100), (day + 6, -30), (3 * day, 10), (3 * day + 1, -200)])
    stmt = rows(balances.daily_account_statement(legs))
    assert stmt == [("a", dt.date(1970, 1, 2), 0, 100, 30, 70, 2),
                    ("a", dt.date(1970, 1, 4), 70, 10, 200, -120, 2)]
    changes = [r.saldo for r in balances.balance_changelog(legs).orderBy("offset").collect()]
    assert changes == [100, 70, 80, -120]
    assert rows(balances.account_balances(legs)) == [("a", -120)]


def test_late_event_report_threshold(spark):
    log = log_df(spark, [
        (0, 0, 1_000 + 60_000, "a", event("a", 1_000, deposit=(1, "x"))),
        (0, 1, 1_000 + 60_001, "a", event("a", 1_000, deposit=(1, "x"))),
        (0, 2, 1_000 + 90_000, "a", event("a", None, deposit=(1, "x"))),
    ])
    got = rows(reports.late_event_report(decode.decode_atm_events(log)), "offset", "lag_ms")
    assert got == [(1, 60_001)]


def test_overdrawn_and_final_state(spark):
    tlog = log_df(spark, [
        (0, 0, 10, "k", typed_event("k", 1, withdrawn=(50, "x"))),
        (0, 1, 20, "k", typed_event("k", 2, withdrawn=(70, "x"))),
        (0, 2, 30, "k", typed_event("k", 3, deposit=(100, "x"))),
        (0, 3, 30, "m", typed_event("m", 3, deposit=(1, "x"))),
    ])
    state = decode.decode_account_state(log_df(spark, [
        (0, 0, 1, "k", {"id": "k", "saldo": 100}),
        (0, 1, 1, "m", {"id": "m", "saldo": 5}),
        (0, 2, 2, "m", None),
        (0, 3, 1, "z", {"id": "z", "saldo": 9}),
        (0, 4, 1, "y", {"saldo": 4}),
    ]))
    stored = tables.stored_account_state(state)
    run = typed.typed_running_balance(decode.valid_typed_events(tlog), start=typed.opening_balances(stored))
    assert rows(run, "offset", "saldo") == [(0, 50), (1, -20), (2, 80), (3, 1)]
    over = typed.overdrawn_accounts(run).collect()
    assert [(r.key, r.min_saldo, r.first_negative, r.negative_events) for r in over] == [
        ("k", -20, ts(20), 1)]
    final = rows(typed.typed_final_balances(decode.valid_typed_events(tlog), stored))
    assert final == [("k", "k", 80), ("m", "m", 1), ("z", "z", 9)]
    assert rows(tables.account_state_current(state)) == [("k", "k", 100), ("y", None, 4), ("z", "z", 9)]


def test_impossible_travel(spark):
    master = tables.atm_master_current(_state(spark, [
        (0, 0, 1, "ATM-N", {"zip": "1", "city": "N", "coordinate": {"latitude": 47.0, "longitude": 8.0}}),
        (0, 1, 1, "ATM-S", {"zip": "2", "city": "S", "coordinate": {"latitude": 46.0, "longitude": 8.0}}),
        (0, 2, 1, "ATM-T", {"zip": "3", "city": "T", "coordinate": {"latitude": 46.0001, "longitude": 8.0}}),
    ]))
    hour = 3_600_000
    legs = ledger.atm_ledger(decode.decode_atm_events(log_df(spark, [
        (0, 0, 0, "a", event("a", 0, deposit=(5, "n"))),
        (0, 1, 0, "a", event("a", 60_000, deposit=(5, "s"))),       # 111 km in a minute
        (0, 2, 0, "a", event("a", 60_000, deposit=(5, "t"))),       # 11 m: too close
        (0, 3, 0, "a", event("a", 3 * hour, deposit=(5, "n"))),     # 111 km in 3 hours
        (0, 4, 0, "a", event("a", 3 * hour, deposit=(5, "s"))),     # same instant
    ])))
    got = rows(enrich.impossible_travel(legs, master), "offset", "prev_offset")
    assert got == [(1, 0), (4, 3)]
    assert all(r.km > 100 for r in enrich.impossible_travel(legs, master).collect())


def test_encoders(spark):
    import json

    legs = ledger.atm_ledger(decode.decode_atm_events(log_df(spark, [
        (0, 0, 1, None, event(None, 1, deposit=(5, None)))])))
    rec = ledger.encode_ledger_records(legs).collect()[0]
    assert rec.key is None
    assert json.loads(rec.value) == {"account": None, "timestamp": 1, "amount": 5, "atm": "ATM-",
                                     "transaction": "deposit"}
    bal = spark.createDataFrame([(0, 1, "k", None, 5)], "partition int, offset long, key string, id string, saldo long")
    assert json.loads(ledger.encode_typed_balances(bal).collect()[0].value) == {"saldo": 5}


def test_producer_retries(spark):
    same = event("a", 5, deposit=(10, "x"))
    log = log_df(spark, [
        (0, 0, 1_000, "a", same),
        (0, 1, 31_000, "a", same),          # retry 30 s later
        (1, 0, 200_000, "a", same),         # too late to be a retry of offset 1
        (0, 2, 1_000, None, same),          # NULL key: not the same key as 'a'
        (0, 3, 2_000, None, same),          # retry of the NULL-keyed record
        (0, 4, 2_000, "a", None),           # NULL values are never retries
        (0, 5, 2_500, "a", None),
    ])
    from ledgerflow.operators import reports as rep
    got = rows(rep.producer_retries(log), "partition", "offset", "prev_partition", "prev_offset", "gap_ms")
    assert got == [(0, 1, 0, 0, 30_000), (0, 3, 0, 2, 1_000)]


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from collections import Counter

    from ledgerflow.plans import batch

    names = ["daily_account_statement", "windowed_activity", "atm_hourly_load",
             "rejected_events_report", "account_balance_asof"]
    before = spark.conf.get("spark.sql.session.timeZone")
    got = {}
    try:
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            for n in names:
                got[(tz, n)] = Counter(map(tuple, getattr(batch, n)(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for n in names:
        assert got[("UTC", n)] == got[("Asia/Kolkata", n)], n


def test_only_one_whole_object_is_json(spark):
    from pyspark.sql import functions as F

    from ledgerflow.functions.json import is_object_parse, parse_object

    good = ['{"account":"a"}', ' {"account":{"n":[1, {}]}}\n', "{}"]
    # made-up texts, malformed on purpose
    bad = ["{'account':'a'}", '{"account":NaN}', '{"account":"a"} trailing', '{"account":"a"}{"account":"b"}', '{"account":"a"},{}',
           '{"account":"a"}] x', '{"account":"a"}}', '{"account":', "[{}]", "null", "1", "", None]
    parsed = spark.createDataFrame([(x,) for x in good + bad], "value string").select("value", parse_object(F.col("value"), ["account"]).alias("p"))
    assert [r[0] for r in parsed.where(is_object_parse(F.col("p"))).select("value").collect()] == good


def test_event_time_out_of_range_is_null(spark):
    log = log_df(spark, [(0, n, 1_773_000_000_000, "a", typed_event("a", at, deposit=(1, "x")))
                         for n, at in enumerate([9_000_000_000_000_000_000, 1_773_000_000_000, -(1 << 60)])])
    got = typed.event_time_assignment(decode.validate_typed_events(log))
    assert rows(got.select("offset", got.event_time.isNull())) == [(0, True), (1, False), (2, True)]
