"""Structured Streaming jobs that process available data and resume after an interruption."""
