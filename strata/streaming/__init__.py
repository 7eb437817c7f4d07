"""Structured Streaming versions of the loads and the running aggregates."""
