"""Readers and writers. All schemas are explicit, and all paths are passed as arguments."""
