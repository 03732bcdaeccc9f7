"""From decoded ATM events to the signed ledger, and the projections and re-keys around it.

The SQL rules: a withdrawal counts only when its amount is below zero and a deposit only when its
amount is above zero; both become positive amounts at an ATM written ``ATM-`` plus the upper-cased
raw id. The ledger then carries withdrawals as negative legs (leg 0) and deposits as positive
legs (leg 1). One record can give two legs or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import atm_master_key, sign_label
from ledgerflow.schemas import DEPOSIT_LEG, WITHDRAWAL_LEG

LEDGER_COLUMNS = ["partition", "offset", "leg", "record_time", "key", "account", "timestamp",
                  "amount", "atm", "transaction"]
LEG_ID = ["partition", "offset", "leg"]
# Total order of ledger legs: record time, partition, offset, then leg.
LEG_ORDER = ["record_time", "partition", "offset", "leg"]


def _withdrawal_kept() -> Column:
    return F.col("withdrawn").isNotNull() & (F.col("withdrawn.amount") < 0)


def _deposit_kept() -> Column:
    return F.col("deposit").isNotNull() & (F.col("deposit.amount") > 0)


def split_atm_events(events: DataFrame) -> DataFrame:
    """Withdrawal and deposit rows with positive amounts and normalized ATM ids.

    One scan feeds both branches: each record is expanded to at most two branch rows by a
    generator, so the events are not read twice. ``branch`` names the stream a row belongs to.
    """
    w = F.when(_withdrawal_kept(), F.struct(
        F.lit("withdrawn").alias("branch"),
        F.abs(F.col("withdrawn.amount")).alias("amount"),
        atm_master_key(F.col("withdrawn.atm")).alias("atm")))
    d = F.when(_deposit_kept(), F.struct(
        F.lit("deposit").alias("branch"),
        F.abs(F.col("deposit.amount")).alias("amount"),
        atm_master_key(F.col("deposit.atm")).alias("atm")))
    rows = (events.filter(_withdrawal_kept() | _deposit_kept())
            .select("partition", "offset", "key", "account", "timestamp",
                    F.explode(F.array(w, d)).alias("b"))
            .filter(F.col("b").isNotNull()))
    return rows.select(F.col("b.branch").alias("branch"), "partition", "offset", "key", "account",
                       "timestamp", F.col("b.amount").alias("amount"), F.col("b.atm").alias("atm"))


def atm_ledger(events: DataFrame) -> DataFrame:
    """Signed ledger legs from decoded ATM events (the split and the merge in one pass).

    Withdrawals give leg 0 with ``-abs(amount)`` tagged 'withdrawn'; deposits give leg 1 with
    ``abs(amount)`` tagged 'deposit'. Key, account, timestamp and record time are the source
    record's. Records without a kept branch are filtered before the generator.
    """
    w = F.when(_withdrawal_kept(), F.struct(
        F.lit(WITHDRAWAL_LEG).alias("leg"),
        (-F.abs(F.col("withdrawn.amount"))).alias("amount"),
        atm_master_key(F.col("withdrawn.atm")).alias("atm"),
        F.lit("withdrawn").alias("transaction")))
    d = F.when(_deposit_kept(), F.struct(
        F.lit(DEPOSIT_LEG).alias("leg"),
        F.abs(F.col("deposit.amount")).alias("amount"),
        atm_master_key(F.col("deposit.atm")).alias("atm"),
        F.lit("deposit").alias("transaction")))
    rows = (events.filter(_withdrawal_kept() | _deposit_kept())
            .select("partition", "offset", "record_time", "key", "account", "timestamp",
                    F.explode(F.array(w, d)).alias("l"))
            .filter(F.col("l").isNotNull()))
    return rows.select("partition", "offset", F.col("l.leg").alias("leg"), "record_time", "key",
                       "account", "timestamp", F.col("l.amount").alias("amount"),
                       F.col("l.atm").alias("atm"), F.col("l.transaction").alias("transaction"))


def ledger_from_split(split: DataFrame) -> DataFrame:
    """Ledger legs from already split rows (the merge stage fed on its own)."""
    leg = F.when(F.col("branch") == "withdrawn", F.lit(WITHDRAWAL_LEG)).otherwise(F.lit(DEPOSIT_LEG))
    amount = F.when(F.col("branch") == "withdrawn", -F.abs("amount")).otherwise(F.abs("amount"))
    return split.select("partition", "offset", leg.alias("leg"), "key", "account", "timestamp",
                        amount.alias("amount"), "atm", F.col("branch").alias("transaction"))


def project_movements(legs: DataFrame) -> DataFrame:
    """Movement rows: ``id`` (the account), ``atm`` and the signed ``amount``."""
    return legs.select(*LEG_ID, F.col("account").alias("id"), "atm", "amount")


def classify_transactions(ledger_rows: DataFrame) -> DataFrame:
    """Ledger rows labelled by the sign of their amount; ``recorded`` keeps the written tag."""
    return ledger_rows.select("partition", "offset", "account", "amount", "atm",
                              F.col("transaction").alias("recorded"),
                              sign_label(F.col("amount")).alias("transaction"))


def rekey_by_atm(events: DataFrame) -> DataFrame:
    """Decoded events keyed by the raw ATM id: the withdrawal's when that struct exists (even
    with a NULL id), else the deposit's, else NULL. The old record key moves into the row."""
    atm_key = (F.when(F.col("withdrawn").isNotNull(), F.col("withdrawn.atm"))
               .when(F.col("deposit").isNotNull(), F.col("deposit.atm")))
    return events.select("partition", "offset", atm_key.alias("atm_key"),
                         F.col("key").alias("old_key"), "account", "timestamp", "withdrawn",
                         "deposit")


def rekey_by_atm_typed(valid_events: DataFrame) -> DataFrame:
    """Accepted typed events keyed by the withdrawal's raw ATM id, else the deposit's; the old
    record key is dropped."""
    new_key = F.when(F.col("withdrawn").isNotNull(), F.col("withdrawn.atm")).otherwise(
        F.col("deposit.atm"))
    return valid_events.select("partition", "offset", new_key.alias("key"), "id", "timestamp",
                               "withdrawn", "deposit")


def encode_ledger_records(legs: DataFrame) -> DataFrame:
    """Ledger legs as keyed JSON records: NULL fields written as null, the key not in the value."""
    value = F.to_json(F.struct("account", "timestamp", "amount", "atm", "transaction"),
                      {"ignoreNullFields": "false"})
    return legs.select(*LEG_ID, "key", value.alias("value"))


def encode_typed_balances(rows: DataFrame) -> DataFrame:
    """Typed balance rows as keyed JSON records ``{"id", "saldo"}`` with NULL fields left out."""
    value = F.to_json(F.struct("id", "saldo"), {"ignoreNullFields": "true"})
    return rows.select("partition", "offset", "key", value.alias("value"))
