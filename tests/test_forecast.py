"""Cash forecasts equal a plain calculation, see nothing of the days they are for, and beat repeating last week."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerflow.operators import forecast
from ledgerflow.plans import jobs
from ledgerflow.plans.outputs import read_committed

START = dt.date(2026, 3, 23)
DAYS = "atm string, day date, amount bigint"


def _forecast(past, atm, day, first, start, half_life, weekday):
    """The mean of an ATM's days before ``start``, mixed with the mean of the same weekday."""
    def mean(days):
        weights = {d: 0.5 ** ((start - d).days / half_life) for d in days}
        return sum(w * past.get((atm, d), 0) for d, w in weights.items()) / sum(weights.values())

    days = [first + dt.timedelta(days=n) for n in range((start - first).days)]
    same = [d for d in days if d.weekday() == day.weekday()]
    return (1 - weekday) * mean(days) + weekday * mean(same or days)


def _weekly(seed, weeks, weekend):
    rng = random.Random(seed)
    days = [START - dt.timedelta(days=n) for n in range(-6, 7 * weeks + 1)]
    return [(atm, d, rng.randint(80, 120) * (weekend if d.weekday() > 4 else 1)) for atm in "ab" for d in days if rng.random() < 0.9]


@pytest.mark.parametrize("weeks, weekend", [(4, 1), (4, 10), (1, 1)])
def test_equals_a_plain_calculation(spark, weeks, weekend):
    rows = _weekly(weeks, weeks, weekend) + [("new", START - dt.timedelta(days=1), 40), ("later", START, 70)]
    got = forecast.cash_forecast(spark.createDataFrame(rows, DAYS), START).collect()
    past = {(atm, d): n for atm, d, n in rows}
    first = min(d for _, d, _ in rows)

    def error(setting):
        before = START - dt.timedelta(days=7)
        seen = {atm for atm, d in past if d < before}
        return sum(abs(_forecast(past, atm, d, first, before, *setting) - past.get((atm, d), 0))
                   for atm in seen for d in (before + dt.timedelta(days=n) for n in range(7)))

    best = min(forecast.SETTINGS, key=error) if weeks > 1 else forecast.SETTINGS[0]
    assert weekend == 1 or best[1] == 1.0
    assert {(r.atm, r.day) for r in got} == {(atm, START + dt.timedelta(days=n)) for atm in ("a", "b", "new") for n in range(7)} and len(got) == 21
    for r in got:
        assert r.forecast == pytest.approx(_forecast(past, r.atm, r.day, first, START, *best)) and r.actual == past.get((r.atm, r.day), 0)


def test_later_days_change_no_forecast(spark):
    rows = _weekly(5, 3, 3)
    changed = [(atm, d, n if d < START else 9 * n) for atm, d, n in rows]
    first, second = ({(r.atm, r.day): r.forecast for r in forecast.cash_forecast(spark.createDataFrame(x, DAYS), START).collect()} for x in (rows, changed))
    assert first == second


def test_nothing_to_learn_from(spark):
    assert forecast.cash_forecast(spark.createDataFrame([], DAYS), START).count() == 0
    assert forecast.cash_forecast(spark.createDataFrame([("a", START, 5)], DAYS), START).count() == 0


def test_beats_repeating_last_week(spark, sf01, scratch_dir):
    rows = jobs.atm_cash_forecast(spark, sf01, scratch_dir).collect()
    daily = {(r.atm, r.day): r.amount for r in read_committed(spark, f"{scratch_dir}/daily_withdrawals").collect()}
    repeated = sum(abs(daily.get((r.atm, r.day - dt.timedelta(days=7)), 0) - r.actual) for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.9 * repeated
    assert all(r.forecast >= 0 for r in rows) and len(rows) == 7 * len({atm for atm, day in daily if day < START})
