"""Structured Streaming versions of the facts, the snapshot and the daily counts."""
