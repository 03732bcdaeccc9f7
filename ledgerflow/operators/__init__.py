"""DataFrame-to-DataFrame operators: decoding, ledger, balances, changelog tables, enrichment,
windows, sketches and reports."""
