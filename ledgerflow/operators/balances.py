"""Account balances from ledger legs: totals, successive values, daily statements, rankings.

Inputs are ledger legs without landing copies (see ``distinct_records``). Accounts compare as
exact strings. Totals use ``groupBy`` with partial aggregation, so a hot account is summed
map-side and only one row per account and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MICROS_PER_DAY, utc_day
from ledgerflow.operators.joins import sized_broadcast
from ledgerflow.operators.ledger import LEG_ID, LEG_ORDER
from ledgerflow.operators.running import DEFAULT_BUCKET_SECONDS, running_sum, time_bucket
from ledgerflow.sources.logs import LOG_ORDER


def with_account(legs: DataFrame) -> DataFrame:
    return legs.filter(F.col("account").isNotNull())


def account_balances(legs: DataFrame) -> DataFrame:
    """One row per non-NULL account: ``saldo`` is the sum of its leg amounts, late legs included."""
    return with_account(legs).groupBy("account").agg(F.sum("amount").alias("saldo"))


def lookup_balance(balances: DataFrame, account: str) -> DataFrame:
    """The balance row of exactly ``account`` (zero or one row)."""
    return balances.filter(F.col("account") == F.lit(account))


def snapshot_limit(balances: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of the balance table. Ordered by account so repeated reads agree; the
    top-n is taken per task before a single merge, never a full sort."""
    return balances.orderBy("account").limit(n)


def balance_changelog(legs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      heavy: DataFrame | None = None) -> DataFrame:
    """The balance of the leg's account after each leg, in record time, partition, offset, leg
    order. The last value of each account equals its ``account_balances`` saldo. ``heavy`` lists
    the accounts whose legs are too many for one task; without it all are split."""
    rows = with_account(legs).select(*LEG_ID, "record_time", "account", "amount")
    out = running_sum(rows, ["account"], LEG_ORDER, "amount", "saldo",
                      time_bucket(F.col("record_time"), bucket_seconds), heavy=heavy)
    return out.select(*LEG_ID, "account", "saldo")


def daily_account_statement(legs: DataFrame) -> DataFrame:
    """Per account and UTC day with legs: opening, credits, debits, closing and leg count.

    Days are aggregated first (partial aggregation, so a hot account is pre-summed per task);
    the opening balance is then a running sum over at most one row per account and day.
    """
    daily = (with_account(legs).groupBy("account", utc_day(F.col("record_time")).alias("day"))
             .agg(F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0)))
                  .alias("credits"),
                  F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(F.lit(0)))
                  .alias("debits"),
                  F.count(F.lit(1)).alias("legs")))
    earlier = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("credits") - F.col("debits")).over(earlier), F.lit(0))
    return (daily.withColumn("opening", opening)
            .select("account", "day", "opening", "credits", "debits",
                    (F.col("opening") + F.col("credits") - F.col("debits")).alias("closing"),
                    "legs"))


def top_accounts_by_turnover(legs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest gross turnover (sum of absolute amounts), ties broken
    by account in binary order, ranked from 1."""
    per_account = with_account(legs).groupBy("account").agg(
        F.sum(F.abs("amount")).alias("turnover"), F.count(F.lit(1)).alias("legs"))
    top = per_account.orderBy(F.desc("turnover"), F.asc("account")).limit(n)
    # the window only ever sees the n rows that survived the limit
    rank = F.row_number().over(Window.orderBy(F.desc("turnover"), F.asc("account")))
    return top.select(rank.alias("rank"), "account", "turnover", "legs")


def ledger_log_balances(ledger_rows: DataFrame) -> DataFrame:
    """Per non-NULL account of decoded ledger log rows: the sum of non-NULL amounts (NULL when
    all are NULL) and the number of rows, whatever the transaction tag says."""
    return (ledger_rows.filter(F.col("account").isNotNull()).groupBy("account")
            .agg(F.sum("amount").alias("saldo"), F.count(F.lit(1)).alias("rows")))


def full_ledger_balances(legs: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Balances over legs derived from ATM events plus rows written straight to the ledger log.

    The two inputs are unioned before one aggregation, so there is a single shuffle and no join.
    """
    both = (legs.select("account", "amount")
            .unionByName(ledger_rows.select("account", "amount")))
    return both.filter(F.col("account").isNotNull()).groupBy("account").agg(
        F.sum("amount").alias("saldo"))


def closed_account_activity(legs: DataFrame, state: DataFrame) -> DataFrame:
    """Closed accounts that still had legs: when they were closed, how many legs fell on the closed
    account, their total and the last one.

    ``state`` is the decoded account state log. A leg falls on a closed account when the latest
    state at its record time is a removal. Only the spans in which accounts were closed are joined,
    so open accounts, whatever their number of legs, match nothing. The spans are broadcast if they
    are few; else adaptive execution splits an account with very many legs.
    """
    usable = state.filter(F.col("is_null") | (F.col("is_object") & F.col("saldo").isNotNull()))
    following = F.lead("record_time").over(Window.partitionBy("key").orderBy(*LOG_ORDER))
    closed = (usable.withColumn("until", following).filter("is_null and (until is null or until > record_time)")
              .select(F.col("key").alias("account"), F.col("record_time").alias("closed_at"), "until"))
    found = (with_account(legs).select("account", "amount", "record_time").join(sized_broadcast(closed), "account")
             .filter("record_time >= closed_at and (until is null or record_time < until)"))
    return found.groupBy("account").agg(F.min("closed_at").alias("closed_at"), F.count(F.lit(1)).alias("legs"),
                                        F.sum("amount").alias("total"), F.max("record_time").alias("last_leg"))


def account_dormancy(legs: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Accounts whose last leg recorded at or before ``as_of`` is more than ``days`` days older
    than ``as_of``: the last leg's record time, the balance at ``as_of`` and the idle time in
    whole days. Legs after ``as_of`` are not seen. One partially aggregated ``groupBy``."""
    seen = with_account(legs).filter(F.col("record_time") <= as_of)
    per_account = seen.groupBy("account").agg(F.max("record_time").alias("last_leg"),
                                              F.sum("amount").alias("saldo"))
    idle_micros = F.unix_micros(as_of) - F.unix_micros("last_leg")
    idle_days = ((idle_micros - F.pmod(idle_micros, F.lit(86_400_000_000)))
                 / F.lit(86_400_000_000)).cast("bigint")
    return (per_account.filter(idle_micros > F.lit(days * 86_400_000_000))
            .select("account", "last_leg", "saldo", idle_days.alias("idle_days")))


def activity_blocks(legs: DataFrame, days: int) -> DataFrame:
    """Per account and block of ``days`` days: its first and last leg, and the sum of amounts.

    No pause of more than ``days`` days fits into a block, so these rows tell everything about such
    pauses. Rows of the same block can be merged by minimum, maximum and sum in any order.
    """
    micros, size = F.unix_micros("record_time"), F.lit(days * MICROS_PER_DAY)
    return with_account(legs).groupBy("account", ((micros - F.pmod(micros, size)) / size).cast("bigint").alias("block")).agg(
        F.min("record_time").alias("first_leg"), F.max("record_time").alias("last_leg"), F.sum("amount").alias("amount"))


def quiet_spells(blocks: DataFrame, clock: Column, days: int) -> DataFrame:
    """Every pause of more than ``days`` days from one leg of an account to its next, or to ``clock``.

    ``blocks`` holds one row per account and block (see ``activity_blocks``). ``saldo`` is the balance
    during the pause, ``cleared_at`` the leg that ended it, and ``idle_days`` its length in whole days.
    """
    account = Window.partitionBy("account").orderBy("block")
    spells = blocks.select("account", "last_leg", F.sum("amount").over(account).alias("saldo"),
                           F.lead("first_leg").over(account).alias("cleared_at"))
    idle = F.unix_micros(F.coalesce("cleared_at", clock)) - F.unix_micros("last_leg")
    whole_days = ((idle - F.pmod(idle, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")
    return spells.withColumn("idle_days", whole_days).filter(idle > F.lit(days * MICROS_PER_DAY))
