"""Structured Streaming versions of the ledger, balance, alert and typed-balance jobs."""
