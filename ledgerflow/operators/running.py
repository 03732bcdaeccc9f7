"""Running totals per key that stay balanced when one key holds a large share of the rows.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(...))`` sorts every row of a key in one
task, so a hot account becomes one straggler holding a large slice of the data. Here the rows of
heavy keys are cut into time buckets (hours of record time by default); other keys have one bucket:

1. the running sum inside each ``(key, bucket)`` is a window partitioned by key *and* bucket;
2. each bucket's total is the running value at its last row (marked by ``lead`` in the same
   window and picked by a filter, so it reads the rows already exchanged for step 1);
3. a small window over those totals gives each bucket the sum of all earlier buckets (the carry);
4. the carry is joined back on ``(key, bucket)`` and added.

Step 1 spreads a hot key over as many tasks as it has buckets. Step 3 only sees one row for each
bucket of a heavy key. The result is identical to the single window because buckets follow the row
order, so it doesn't depend on which keys are called heavy. Without a list of them all are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
WHOLE = -(1 << 62)  # the only bucket of a key that isn't split


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long spans since the epoch."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, size)) / size).cast("long")


def _bucketed(df: DataFrame, keys: list[str], bucket: Column, heavy: DataFrame | None) -> DataFrame:
    """Rows with a key, and their ``_bucket``: ``WHOLE`` if the key isn't split."""
    rows, number = _keyed(df, keys), F.coalesce(bucket.cast("long"), F.lit(-1).cast("long"))
    if heavy is None:
        return rows.withColumn("_bucket", number)
    # each heavy key has a minimum of rows, so there are few of them, whatever the size of the input
    found = rows.join(F.broadcast(heavy.select(*keys).distinct().withColumn("_heavy", F.lit(True))), keys, "left")
    return found.withColumn("_bucket", F.when(F.col("_heavy"), number).otherwise(F.lit(WHOLE))).drop("_heavy")


def _last_of_split() -> Column:
    """True for the last row of each bucket of a split key. One expression on a window's output, so
    that no part of it is moved below the exchange that all branches share."""
    return F.when(F.col("_last"), F.col("_bucket") != WHOLE)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str, bucket: Column, start: DataFrame | None = None,
                heavy: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over each row and all earlier rows of its key.

    ``order`` must be a total order within a key and ``bucket`` must never decrease along it.
    ``start``, when given, is a DataFrame of ``keys`` plus ``start`` holding each key's opening
    value (keys missing from it start at 0). ``heavy`` lists the keys whose rows are too many for
    one task. Rows with a NULL key are dropped: they have no key to accumulate under. NULL values
    count as 0.

    The rows are exchanged once, by key and bucket. The per-bucket totals are aggregated from
    the same exchanged rows (already clustered, so no second exchange and no second pass over
    the input), and only the small carry table is shuffled again for the join.
    """
    keys = list(keys)
    rows = _bucketed(df, keys, bucket, heavy)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    summed = (rows.withColumn("_within", F.sum(F.coalesce(F.col(value), F.lit(0))).over(within))
              .withColumn("_last", F.lead(F.lit(1)).over(last).isNull()))

    # A bucket's total is the running value at its last row, picked by a filter on the window
    # output: both branches then read the same exchanged rows and the input is decoded once.
    needed = F.col("_last") if start is not None else _last_of_split()
    totals = summed.filter(needed).select(*keys, "_bucket", F.col("_within").alias("_bucket_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_bucket",
                          F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_carry"))
    if start is not None:
        carry = (carry.join(start.select(*keys, F.col("start").alias("_start")), keys, "left")
                 .select(*keys, "_bucket", (F.col("_carry") + F.coalesce("_start", F.lit(0)))
                         .alias("_carry")))
    return (summed.join(carry.filter(F.col("_carry") != 0), [*keys, "_bucket"], "left")
            .withColumn(out, F.coalesce("_carry", F.lit(0)) + F.col("_within"))
            .drop("_bucket", "_carry", "_within", "_last"))


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.filter(not_null)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: Column, prefix: str = "prev_", heavy: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the values of the previous row of the same key.

    Like ``lag`` over ``Window.partitionBy(keys).orderBy(order)``, but a hot key is spread over
    its time buckets: ``lag`` runs per ``(key, bucket)``, and the first row of each bucket takes
    the last row of the key's nearest earlier bucket. Each bucket's last row is marked by the
    same window (``lead`` is NULL there) and picked by a filter, so the carry is built from the
    rows already exchanged for the window, without a second pass over the input. ``bucket``
    must never decrease along ``order``; ``heavy`` is as in ``running_sum``. Rows with a NULL key
    are dropped.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    rows = _bucketed(df, keys, bucket, heavy)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = (rows.withColumn("_first", F.lag(F.lit(1)).over(inner).isNull())
            .withColumn("_last", F.lead(F.lit(1)).over(inner).isNull()))
    for c in cols:
        rows = rows.withColumn(prefix + c, F.lag(c).over(inner))

    last = rows.filter(_last_of_split()).select(*keys, "_bucket", F.struct(*cols).alias("_row"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_row").over(across).alias("_carry"))
    out = rows.join(carry, [*keys, "_bucket"], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col(f"_carry.{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_bucket", "_first", "_last", "_carry")
