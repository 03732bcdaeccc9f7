"""Column-level helpers: strict JSON field access and the scalar expressions of the ledger."""
