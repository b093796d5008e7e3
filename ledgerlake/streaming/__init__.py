"""Structured Streaming versions of the report jobs with exactly-once ledger sinks."""
