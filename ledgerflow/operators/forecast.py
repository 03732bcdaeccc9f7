"""Forecast of the cash withdrawn at each ATM, to plan refills a week ahead.

A forecast mixes two averages of the ATM's past days: over all of them, and over those on the same
weekday. Recent days weigh more. How fast days lose weight, and how much the weekday counts, are
chosen by the error each setting would have had in the last week before the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import utc_day

WEEK = 7
# (days after which a day counts half, weight of the weekday's own average); the first is used
# where the log is too short to compare them
SETTINGS = [(half_life, weekday) for half_life in (365, 28, 7) for weekday in (0.0, 0.25, 0.5, 1.0)]


def daily_withdrawals(legs: DataFrame) -> DataFrame:
    """``atm, day, amount``: absolute withdrawals per ATM and UTC day of record time."""
    taken = legs.filter(F.col("transaction") == "withdrawn")
    return taken.groupBy("atm", utc_day(F.col("record_time")).alias("day")).agg(F.sum(F.abs("amount")).alias("amount"))


def _candidates(daily: DataFrame, first: dt.date, start: dt.date) -> DataFrame:
    """``atm, day, forecasts`` for the week from ``start``, with one forecast for each setting.

    Learns from the days from ``first`` up to ``start``; those without withdrawals count as 0.
    """
    age, ages = F.datediff(F.lit(start), "day"), range(1, (start - first).days + 1)
    sums, means = [], []
    for half_life in dict.fromkeys(h for h, _ in SETTINGS):
        for ahead in range(WEEK):
            same_weekday = F.pmod(age + ahead, F.lit(WEEK)) == 0
            weighted = F.col("amount") * F.pow(F.lit(0.5), age / half_life)
            sums.append(F.sum(F.when(same_weekday, weighted).otherwise(0.0)).alias(f"sum_{half_life}_{ahead}"))
    for ahead in range(WEEK):
        row = []
        for half_life, weekday in SETTINGS:
            days = sum(0.5 ** (a / half_life) for a in ages)
            same_days = sum(0.5 ** (a / half_life) for a in ages if (a + ahead) % WEEK == 0)
            overall = sum((F.col(f"sum_{half_life}_{k}") for k in range(WEEK)), F.lit(0.0)) / days
            own = F.col(f"sum_{half_life}_{ahead}") / same_days if same_days else overall
            row.append(overall * (1 - weekday) + own * weekday)
        means.append(F.array(*row))
    past = daily.filter((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(start)))
    return (past.groupBy("atm").agg(*sums).select("atm", F.posexplode(F.array(*means)).alias("ahead", "forecasts"))
            .select("atm", F.date_add(F.lit(start), F.col("ahead")).alias("day"), "forecasts"))


def _with_actual(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    return forecasts.join(daily, ["atm", "day"], "left").withColumn("actual", F.coalesce("amount", F.lit(0).cast("bigint"))).drop("amount")


def best_setting(daily: DataFrame, first: dt.date, start: dt.date) -> int:
    """Index of the setting with the smallest absolute error in the week before ``start``."""
    if (start - first).days < 2 * WEEK:
        return 0
    tried = _with_actual(_candidates(daily, first, start - dt.timedelta(days=WEEK)), daily.filter(F.col("day") < F.lit(start)))
    errors = tried.agg(*[F.sum(F.abs(F.col("forecasts")[n] - F.col("actual"))) for n in range(len(SETTINGS))]).first()
    return min(range(len(SETTINGS)), key=lambda n: (errors[n] or 0.0, n))


def cash_forecast(daily: DataFrame, start: dt.date) -> DataFrame:
    """``atm, day, forecast, actual`` for the seven days from ``start``, per ATM with earlier withdrawals.

    Only days before ``start`` are learned from; ``actual`` is what was then withdrawn. ``daily`` is read
    several times, so store it first. Empty when nothing was withdrawn before ``start``.
    """
    first = daily.filter(F.col("day") < F.lit(start)).agg(F.min("day")).first()[0] or start - dt.timedelta(days=1)
    setting = best_setting(daily, first, start)
    chosen = _candidates(daily, first, start).select("atm", "day", F.col("forecasts")[setting].alias("forecast"))
    return _with_actual(chosen, daily)
