"""Data quality: pre-load checks, source profiling, and post-load audits and reconciliation."""
