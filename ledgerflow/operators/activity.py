"""Activity per account in tumbling windows, and velocity alerts over it.

Windows are epoch-aligned on record time: ``[start, start + size)``. A late event counts in the
window of its own record time. The same functions serve batch DataFrames and streams (add a
watermark on ``record_time`` upstream to bound streaming state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "5 minutes"
MIN_MOVEMENTS = 2
MIN_TOTAL = 100


def windowed_activity(legs: DataFrame, size: str = WINDOW_SIZE, gross: bool = True) -> DataFrame:
    """Per account and window: ``movements`` (leg count) and ``total`` (sum of absolute amounts
    when ``gross``, of signed amounts otherwise). Legs without an account are left out."""
    amount = F.abs("amount") if gross else F.col("amount")
    agg = (legs.filter(F.col("account").isNotNull())
           .groupBy("account", F.window("record_time", size).alias("w"))
           .agg(F.count(F.lit(1)).alias("movements"), F.sum(amount).alias("total")))
    return agg.select("account", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "movements", "total")


def velocity_alerts(activity: DataFrame, min_movements: int = MIN_MOVEMENTS,
                    min_total: int = MIN_TOTAL) -> DataFrame:
    """Windows with at least ``min_movements`` legs and a total of at least ``min_total``."""
    return activity.filter((F.col("movements") >= min_movements) & (F.col("total") >= min_total))
