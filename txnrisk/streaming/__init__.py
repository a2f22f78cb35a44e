"""Structured Streaming versions of feed validation, the three aggregates and rule alerts."""
