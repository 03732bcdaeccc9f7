"""Build small landed logs in tests: rows of (partition, offset, record time in ms, key, value).

A value given as a dict is written as JSON text, a str is written as it is (so broken JSON can
be written), and None is a NULL value.
"""

from __future__ import annotations

import datetime as dt
import json

from ledgerflow.schemas import ENVELOPE

# Naive UTC datetimes: the test process runs in UTC, which is how Spark hands timestamps back.
EPOCH = dt.datetime(1970, 1, 1)


def ts(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def log_df(spark, rows):
    data = []
    for partition, offset, record_ms, key, value in rows:
        text = json.dumps(value) if isinstance(value, dict) else value
        data.append((partition, offset, ts(record_ms), key, text))
    return spark.createDataFrame(data, ENVELOPE)


def event(account, timestamp, withdrawn=None, deposit=None, **extra):
    """An ATM event payload; structs given as (amount, atm) tuples, absent when None."""
    v = {"account": account, "timestamp": timestamp}
    if withdrawn is not None:
        v["withdrawn"] = {"amount": withdrawn[0], "atm": withdrawn[1]}
    if deposit is not None:
        v["deposit"] = {"amount": deposit[0], "atm": deposit[1]}
    v.update(extra)
    return v


def typed_event(id_, timestamp, withdrawn=None, deposit=None, **extra):
    v = {"id": id_, "timestamp": timestamp}
    if withdrawn is not None:
        v["withdrawn"] = {"amount": withdrawn[0], "atm": withdrawn[1]}
    if deposit is not None:
        v["deposit"] = {"amount": deposit[0], "atm": deposit[1]}
    v.update(extra)
    return v


def rows(df, *cols):
    """Rows of ``df`` as sorted tuples of ``cols`` (all columns when none are given)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)
