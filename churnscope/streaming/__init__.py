"""Structured Streaming versions of the order fact and running aggregates."""
