"""Schema constants for logs and the relations derived from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed log envelope: one row per stored record (copies share partition and offset).
ENVELOPE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A withdrawal or deposit: struct<amount bigint, atm string>.
TXN = T.StructType([
    T.StructField("amount", T.LongType()),
    T.StructField("atm", T.StringType()),
])

# Payload fields of an ATM event (the SQL profile) and of a typed event (the typed profile).
ATM_EVENT_FIELDS = ("account", "timestamp", "withdrawn", "deposit")
TYPED_EVENT_FIELDS = ("id", "timestamp", "withdrawn", "deposit")
TXN_FIELDS = ("amount", "atm")

# Payload fields of a ledger row written straight to the ledger log.
LEDGER_FIELDS = ("account", "timestamp", "amount", "atm", "transaction")

# Coordinates are stored with six decimals; nine digits also hold longitudes above 100.
COORDINATE_TYPE = T.DecimalType(9, 6)

# Ledger leg numbers: a withdrawal is leg 0 and a deposit leg 1 of its source record.
WITHDRAWAL_LEG = 0
DEPOSIT_LEG = 1
