"""Decoding and validation of landed log payloads.

Every function takes a log DataFrame with the envelope columns and returns typed rows. Parsing is
one ``from_json`` per record; field types are checked on the parsed VARIANT values, so the whole
decode stays in the JVM and inside whole-stage code generation. Decoders keep landing copies;
callers remove them with ``distinct_records`` after projecting, where the shuffle is cheapest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json as J
from ledgerflow.schemas import ATM_EVENT_FIELDS, COORDINATE_TYPE, LEDGER_FIELDS, TXN_FIELDS, TYPED_EVENT_FIELDS

ENVELOPE_KEEP = ["partition", "offset", "record_time", "key"]

ATM_EVENT_COLUMNS = ENVELOPE_KEEP + ["account", "timestamp", "withdrawn", "deposit"]


PARSED = "_parsed"


def _decoded(log: DataFrame, keep: list[str], parsed: Column, fields, *parts) -> DataFrame:
    """``keep`` columns plus decoded fields, with the JSON parsed exactly once per record.

    ``parsed`` is the parse expression; ``fields(p)`` builds the output columns from the parsed
    column ``p``. Each of ``parts`` names values that several fields are made from; they become columns
    of their own first, one step after the other, so each is worked out once. All fields then pass
    through a one-row generator: otherwise the optimizer would copy the parse into every later
    filter on a decoded field (filters are pushed below projections), parsing each record twice,
    while a generator's output cannot be pushed below it. The generator only gathers finished
    columns, as expressions inside it are evaluated again wherever they occur.
    """
    rows = log.select(*dict.fromkeys([*keep, "value"]), parsed.alias(PARSED))
    for part in parts:
        rows = rows.withColumns(part(F.col(PARSED)))
    finished = rows.select(*keep, F.struct(*fields(F.col(PARSED))).alias(PARSED))
    return finished.select(*keep, F.inline(F.array(PARSED)))


def _status(value: Column, parsed: Column) -> Column:
    """Quarantine reason of a record: 'null_value', 'not_json' or NULL when it decodes."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~J.is_object_parse(parsed), F.lit("not_json")))


def parse_atm_events(log: DataFrame) -> DataFrame:
    """ATM event records with their decoded payload and a ``status`` (NULL when decodable)."""
    parsed = J.parse_object(F.col("value"), ATM_EVENT_FIELDS)
    return _decoded(log, ENVELOPE_KEEP + ["value"], parsed, lambda p: [
        _status(F.col("value"), p).alias("status"),
        J.as_string(p["account"]).alias("account"),
        J.as_integer(p["timestamp"]).alias("timestamp"),
        J.txn_struct(F.col("_withdrawn")).alias("withdrawn"),
        J.txn_struct(F.col("_deposit")).alias("deposit"),
    ], lambda p: {f"_{side}": J.members(p[side], TXN_FIELDS) for side in ("withdrawn", "deposit")})


def stage_atm_events(log: DataFrame) -> DataFrame:
    """As ``parse_atm_events``, with the raw text only where it doesn't decode."""
    return parse_atm_events(log).withColumn("value", F.when(F.col("status").isNotNull(), F.col("value")))


def decode_atm_events(log: DataFrame) -> DataFrame:
    """Typed ATM events: ``account, timestamp, withdrawn, deposit`` plus the envelope.

    Field names match exactly; a missing field, JSON null or wrongly typed value is NULL (so a
    quoted or fractional amount is NULL); unknown fields are ignored; strings are kept as they
    are. Records that are NULL or not a JSON object are left out (see ``atm_event_quarantine``).
    """
    return parse_atm_events(log).filter(F.col("status").isNull()).select(*ATM_EVENT_COLUMNS)


def atm_event_quarantine(log: DataFrame) -> DataFrame:
    """Records that do not decode, with ``reason`` 'null_value' or 'not_json'."""
    return (parse_atm_events(log).filter(F.col("status").isNotNull())
            .select("partition", "offset", "record_time", "key", "value",
                    F.col("status").alias("reason")))


# ---------------------------------------------------------------------------------------------
# Ledger rows written straight to the ledger log


def decode_ledger_log(log: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Ledger log rows: ``account, timestamp, amount, atm, transaction`` plus the envelope.

    NULL and non-object values are skipped unless ``keep_invalid``, in which case they stay with
    ``is_object`` false and NULL fields.
    """
    parsed = J.parse_object(F.col("value"), LEDGER_FIELDS)
    rows = _decoded(log, ENVELOPE_KEEP, parsed, lambda p: [
        (F.col("value").isNotNull() & J.is_object_parse(p)).alias("is_object"),
        J.as_string(p["account"]).alias("account"),
        J.as_integer(p["timestamp"]).alias("timestamp"),
        J.as_integer(p["amount"]).alias("amount"),
        J.as_string(p["atm"]).alias("atm"),
        J.as_string(p["transaction"]).alias("transaction"),
    ])
    return rows if keep_invalid else rows.filter("is_object").drop("is_object")


def validate_ledger_log(log: DataFrame) -> DataFrame:
    """Every ledger log record with ``valid`` and the first failing check as ``reason``.

    Checks in order: not_json, missing_account, missing_timestamp, missing_amount, bad_atm (an
    atm no longer than the bare prefix), bad_transaction (neither tag), sign_mismatch (the sign of
    the amount contradicts the tag; zero always does).
    """
    r = decode_ledger_log(log, keep_invalid=True)
    tag, amount = F.col("transaction"), F.col("amount")
    sign_ok = ((tag == "withdrawn") & (amount < 0)) | ((tag == "deposit") & (amount > 0))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(F.col("account").isNull(), F.lit("missing_account"))
              .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
              .when(amount.isNull(), F.lit("missing_amount"))
              .when(F.coalesce(F.length("atm"), F.lit(0)) <= 4, F.lit("bad_atm"))
              .when(~tag.isin("withdrawn", "deposit") | tag.isNull(), F.lit("bad_transaction"))
              .when(~sign_ok, F.lit("sign_mismatch")))
    return r.select(*ENVELOPE_KEEP, "account", "timestamp", "amount", "atm", "transaction",
                    reason.isNull().alias("valid"), reason.alias("reason"))


# ---------------------------------------------------------------------------------------------
# Typed events (strict model)

TYPED_COLUMNS = ENVELOPE_KEEP + ["id", "timestamp", "withdrawn", "deposit"]


def _unknown_keys(keys: Column, allowed: tuple[str, ...]) -> Column:
    """True when the key array has a name outside ``allowed`` (NULL arrays have none)."""
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    return F.coalesce(F.size(F.array_except(keys, allowed_arr)) > 0, F.lit(False))


def _bad_txn(v: Column, txn: Column) -> Column:
    """A present field that isn't an object with an integer amount and a string atm."""
    return _present(v) & (txn["amount"].isNull() | txn["atm"].isNull())


def _present(v: Column) -> Column:
    """The field exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def validate_typed_events(log: DataFrame) -> DataFrame:
    """Typed events checked against the strict model, with the decoded fields.

    A record is valid when its value is a JSON object whose field names are only id, timestamp,
    withdrawn, deposit (and amount, atm inside the two objects); id is a string; timestamp is a
    JSON integer; at least one of withdrawn and deposit is present; and each present one has an
    integer amount and a string atm. ``reason`` is the first failing check in the order
    not_json, unknown_field, missing_id, missing_timestamp, no_transaction, bad_transaction.
    The record key is not checked. Landing copies are kept.
    """
    def members(p: Column) -> dict[str, Column]:
        return {"_withdrawn": J.members(p["withdrawn"]), "_deposit": J.members(p["deposit"])}

    def values(p: Column) -> dict[str, Column]:
        unknown = (_unknown_keys(F.json_object_keys(F.col("value")), TYPED_EVENT_FIELDS)
                   | _unknown_keys(F.map_keys("_withdrawn"), TXN_FIELDS)
                   | _unknown_keys(F.map_keys("_deposit"), TXN_FIELDS))
        return {"_unknown": unknown, "_id": J.as_string(p["id"]), "_timestamp": J.as_integer(p["timestamp"]),
                "_w": J.txn_struct(F.col("_withdrawn")), "_d": J.txn_struct(F.col("_deposit"))}

    def reason(p: Column) -> dict[str, Column]:
        w, d = p["withdrawn"], p["deposit"]
        return {"_reason": F.when(~J.is_object_parse(p), F.lit("not_json"))
                .when(F.col("_unknown"), F.lit("unknown_field"))
                .when(F.col("_id").isNull(), F.lit("missing_id"))
                .when(F.col("_timestamp").isNull(), F.lit("missing_timestamp"))
                .when(~_present(w) & ~_present(d), F.lit("no_transaction"))
                .when(_bad_txn(w, F.col("_w")) | _bad_txn(d, F.col("_d")), F.lit("bad_transaction"))}

    def fields(p: Column) -> list[Column]:
        return [F.col("_reason").isNull().alias("valid"), F.col("_reason").alias("reason"), F.col("_id").alias("id"),
                F.col("_timestamp").alias("timestamp"), F.col("_w").alias("withdrawn"), F.col("_d").alias("deposit")]

    # the known fields are parsed as VARIANTs; top-level names come from the key listing
    return _decoded(log, ENVELOPE_KEEP, J.parse_object(F.col("value"), TYPED_EVENT_FIELDS), fields, members, values, reason)


def valid_typed_events(log: DataFrame) -> DataFrame:
    """Accepted typed events: ``id, timestamp, withdrawn, deposit`` plus the envelope."""
    return validate_typed_events(log).filter("valid").select(*TYPED_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Changelog payloads


def decode_account_state(log: DataFrame) -> DataFrame:
    """Account state records: ``id`` (string) and ``saldo`` (integer), with flags.

    ``is_null`` marks a tombstone (NULL value); ``is_object`` a JSON object value.
    """
    parsed = J.parse_object(F.col("value"), ("id", "saldo"))
    return _decoded(log, ENVELOPE_KEEP, parsed, lambda p: [
        F.col("value").isNull().alias("is_null"),
        (F.col("value").isNotNull() & J.is_object_parse(p)).alias("is_object"),
        J.as_string(p["id"]).alias("id"),
        J.as_integer(p["saldo"]).alias("saldo"),
    ])


def decode_atm_state(log: DataFrame) -> DataFrame:
    """ATM master records: ``zip, city`` (strings) and ``latitude, longitude`` (decimal(9,6)).

    ``is_null`` marks a removal (NULL value); ``is_object`` a JSON object value. Unknown fields
    are ignored; a wrongly typed or missing field is NULL.
    """
    def fields(p: Column) -> list[Column]:
        coord = p["coordinate"]
        prec, scale = COORDINATE_TYPE.precision, COORDINATE_TYPE.scale
        lat = F.when(J.is_object(coord), J.as_decimal(J.member(coord, "latitude"), prec, scale))
        lon = F.when(J.is_object(coord), J.as_decimal(J.member(coord, "longitude"), prec, scale))
        return [F.col("value").isNull().alias("is_null"),
                (F.col("value").isNotNull() & J.is_object_parse(p)).alias("is_object"),
                J.as_string(p["zip"]).alias("zip"), J.as_string(p["city"]).alias("city"),
                lat.alias("latitude"), lon.alias("longitude")]

    return _decoded(log, ENVELOPE_KEEP,
                    J.parse_object(F.col("value"), ("zip", "city", "coordinate")), fields)
