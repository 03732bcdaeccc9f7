"""ledgerflow: keyed ATM transaction logs analysed with Spark DataFrames and Structured Streaming.

The library reads landed copies of keyed logs (an envelope of partition, offset, record_time,
key and a JSON value), decodes and validates them, splits ATM events into a signed ledger, keeps
account balances (totals, running balances, daily statements), turns changelogs into tables,
enriches ledger legs with ATM master data and distances, and flags bursts of activity in time
windows. Every operator is a DataFrame-to-DataFrame function; the ``plans`` package wires them
into jobs over a folder of tables and the ``streaming`` package runs the same logic on streams.
"""

__version__ = "0.1.0"
