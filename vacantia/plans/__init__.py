"""Idempotent batch jobs that combine operators and write their outputs."""
