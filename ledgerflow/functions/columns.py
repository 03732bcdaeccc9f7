"""Scalar column helpers shared by the operators. All are Spark built-ins composed in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Master-data key of an ATM: this prefix followed by the upper-cased raw id.
ATM_KEY_PREFIX = "ATM-"

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0

# Reference point for distances: latitude, longitude in degrees.
REFERENCE_POINT = (45.997129, 8.899271)

MICROS_PER_DAY = 86_400_000_000


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate texts with NULL parts read as empty text (never NULL itself)."""
    return F.concat(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def atm_master_key(raw_atm: Column) -> Column:
    """``ATM-`` plus the raw id upper-cased, white space kept; a NULL id gives ``ATM-``."""
    return concat_skip_nulls(F.lit(ATM_KEY_PREFIX), F.upper(raw_atm))


def sign_label(amount: Column) -> Column:
    """'withdrawn' below zero, 'deposit' above zero, 'unknown' for zero or NULL."""
    return (F.when(amount < 0, F.lit("withdrawn"))
            .when(amount > 0, F.lit("deposit"))
            .otherwise(F.lit("unknown")))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    # subtracting the remainder first makes the division exact, so days before 1970 floor too
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere; NULL when any coordinate is NULL.

    The clamp on the inner term uses ``when`` rather than ``least``, because ``least`` skips
    NULLs and would turn a missing coordinate into half the Earth's circumference.
    """
    la1, lo1, la2, lo2 = (F.radians(c.cast("double")) for c in (lat1, lon1, lat2, lon2))
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
