"""Readers for landed logs, in batch (``logs``) and as streams (``ledgerflow.streaming``)."""

from ledgerflow.sources.logs import (
    LOG_ORDER,
    RECORD_ID,
    dedupe_records,
    distinct_records,
    offset_gap_report,
    read_log,
    read_table,
    records_since,
    replay_range,
    spread_records,
    table_path,
    utc_instant,
)

__all__ = [
    "LOG_ORDER", "RECORD_ID", "dedupe_records", "distinct_records", "offset_gap_report",
    "read_log", "read_table", "records_since", "replay_range", "spread_records", "table_path", "utc_instant",
]
