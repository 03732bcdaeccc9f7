"""Ledger legs joined to ATM master data: labels and cities, versions valid at the time,
distances, unknown ATMs, daily and hourly cash flow and impossible travel.

The master table is a dimension that does not grow with the events; it is broadcast behind a
size check (``joins.sized_broadcast``). Distances are computed once per ATM before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import REFERENCE_POINT, concat_skip_nulls, haversine_km, sign_label, utc_day
from ledgerflow.operators.joins import sized_broadcast
from ledgerflow.operators.ledger import LEG_ID
from ledgerflow.operators.running import with_previous

ENRICHED_COLUMNS = [*LEG_ID, "account", "amount", "transaction", "atm", "city"]


def _labelled(joined: DataFrame, *more: str) -> DataFrame:
    city = concat_skip_nulls(F.col("zip"), F.lit(" "), F.col("city"))
    return joined.select(*LEG_ID, "account", "amount", sign_label(F.col("amount")).alias("transaction"),
                         "atm", city.alias("city"), *more)


def enrich_transactions(legs: DataFrame, master: DataFrame) -> DataFrame:
    """Every leg once, left-joined on ``atm == id`` (exact match) to the master table: the sign
    label, and ``city`` as zip, a space and city with NULL parts empty (' ' without a match)."""
    dim = master.select(F.col("id").alias("_id"), "zip", "city")
    joined = legs.join(sized_broadcast(dim), F.col("atm") == F.col("_id"), "left")
    return _labelled(joined)


def _held_at_leg() -> Column:
    """True where a master span with columns ``_id, valid_from, valid_to`` covers a leg's record time."""
    return ((F.col("atm") == F.col("_id")) & (F.col("valid_from") <= F.col("record_time"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("record_time"))))


def legs_within(legs: DataFrame, spans: DataFrame) -> DataFrame:
    """Legs at an ATM during one of its ``spans`` (``id, valid_from, valid_to``)."""
    dim = spans.select(F.col("id").alias("_id"), "valid_from", "valid_to")
    return legs.join(sized_broadcast(dim), _held_at_leg(), "left_semi")


def enrich_transactions_asof(legs: DataFrame, history: DataFrame, *more: str) -> DataFrame:
    """Every leg once, matched to the master version valid at its record time
    (``valid_from <= record_time < valid_to``, an open ``valid_to`` never ending). ``more`` names
    columns of ``legs`` to keep besides.

    An equi-join on the ATM id with the interval as a join condition: each leg meets only the
    few versions of its own ATM, and versions of one id never overlap, so at most one matches.
    """
    dim = history.select(F.col("id").alias("_id"), "valid_from", "valid_to", "zip", "city")
    return _labelled(legs.join(sized_broadcast(dim), _held_at_leg(), "left"), *more)


def atm_distance_from_point(legs: DataFrame, master: DataFrame,
                            point: tuple[float, float] = REFERENCE_POINT) -> DataFrame:
    """Matched legs with whole kilometres (truncated) from their ATM to ``point``; NULL when a
    coordinate is NULL. ``id`` is the leg's account. Legs at unknown ATMs are dropped."""
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(point[0]), F.lit(point[1]))
    dim = master.select(F.col("id").alias("_id"), km.cast("int").alias("distance_km"))
    joined = legs.join(sized_broadcast(dim), F.col("atm") == F.col("_id"), "inner")
    return joined.select(*LEG_ID, F.col("account").alias("id"), "distance_km")


def unknown_atm_transactions(legs: DataFrame, master: DataFrame) -> DataFrame:
    """Per ATM id unknown to the master table (exact match; 'ATM-' from NULL ids included): leg
    count, distinct non-NULL accounts and the sum of signed amounts."""
    known = sized_broadcast(master.select(F.col("id").alias("atm")))
    unknown = legs.join(known, "atm", "left_anti")
    return unknown.groupBy("atm").agg(F.count(F.lit(1)).alias("legs"),
                                      F.countDistinct("account").alias("accounts"),
                                      F.sum("amount").alias("total"))


def atm_daily_cash_flow(legs: DataFrame, master: DataFrame) -> DataFrame:
    """Per ATM and UTC day of record time: withdrawal and deposit counts and absolute sums, net
    flow, and the ATM's city (NULL without a master row). Aggregates before the join."""
    is_w, is_d = F.col("transaction") == "withdrawn", F.col("transaction") == "deposit"
    zero = F.lit(0).cast("bigint")
    daily = legs.groupBy("atm", utc_day(F.col("record_time")).alias("day")).agg(
        F.count(F.when(is_w, F.lit(1))).alias("withdrawals"),
        F.coalesce(F.sum(F.when(is_w, F.abs("amount"))), zero).alias("withdrawn"),
        F.count(F.when(is_d, F.lit(1))).alias("deposits"),
        F.coalesce(F.sum(F.when(is_d, F.abs("amount"))), zero).alias("deposited"),
    )
    dim = master.select(F.col("id").alias("_id"), "city")
    joined = daily.join(sized_broadcast(dim), F.col("atm") == F.col("_id"), "left")
    return joined.select("atm", "day", "city", "withdrawals", "withdrawn", "deposits", "deposited",
                         (F.col("deposited") - F.col("withdrawn")).alias("net"))


def atm_hourly_load(legs: DataFrame) -> DataFrame:
    """Per ATM and UTC hour of record time: withdrawal and deposit counts and absolute sums, and
    the hour's share of the ATM's withdrawals that day (NULL on a day without withdrawals).

    Hours are aggregated first (partially, per task); the daily total is then a window over at
    most 24 rows per ATM and day.
    """
    is_w, is_d = F.col("transaction") == "withdrawn", F.col("transaction") == "deposit"
    zero = F.lit(0).cast("bigint")
    micros = F.unix_micros("record_time")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    hourly = legs.groupBy("atm", hour.alias("hour")).agg(
        F.count(F.when(is_w, F.lit(1))).alias("withdrawals"),
        F.coalesce(F.sum(F.when(is_w, F.abs("amount"))), zero).alias("withdrawn"),
        F.count(F.when(is_d, F.lit(1))).alias("deposits"),
        F.coalesce(F.sum(F.when(is_d, F.abs("amount"))), zero).alias("deposited"),
    )
    day = Window.partitionBy("atm", utc_day(F.col("hour")))
    daily = F.sum("withdrawn").over(day)
    return hourly.select("atm", "hour", "withdrawals", "withdrawn", "deposits", "deposited",
                         F.when(daily > 0, F.col("withdrawn") / daily).alias("share_of_day"))


def impossible_travel(legs: DataFrame, master: DataFrame, min_km: float = 50.0,
                      max_kmh: float = 900.0, bucket_ms: int = 3_600_000,
                      heavy: DataFrame | None = None) -> DataFrame:
    """Consecutive legs of one account at different ATMs that are more than ``min_km`` apart and
    would need more than ``max_kmh`` (or happen at the same instant).

    Only legs with an account, a payload time and an ATM with both coordinates take part. Legs
    are ordered per account by payload time, partition, offset and leg; the previous leg is found
    per time bucket (see ``with_previous``) so a hot account is not sorted in one task.
    """
    dim = master.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("_id"), F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"))
    located = (legs.filter(F.col("account").isNotNull() & F.col("timestamp").isNotNull())
               .join(sized_broadcast(dim), F.col("atm") == F.col("_id"), "inner")
               .select(*LEG_ID, "account", "timestamp", "atm", "lat", "lon"))
    bucket = (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(bucket_ms))) / F.lit(bucket_ms)
    paired = with_previous(located, ["account"], ["timestamp", "partition", "offset", "leg"],
                           ["partition", "offset", "leg", "timestamp", "atm", "lat", "lon"],
                           bucket.cast("long"), heavy=heavy)
    km = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    seconds = (F.col("timestamp") - F.col("prev_timestamp")) / F.lit(1000.0)
    pairs = (paired.filter(F.col("prev_atm").isNotNull() & (F.col("prev_atm") != F.col("atm")))
             .withColumn("km", km).withColumn("seconds", seconds))
    flagged = pairs.filter((F.col("km") > min_km) & ((F.col("seconds") == 0)
                                                     | (F.col("km") * 3600 / F.col("seconds") > max_kmh)))
    return flagged.select(*LEG_ID, "account", F.col("prev_partition"), F.col("prev_offset"),
                          F.col("prev_leg"), "km", "seconds")
