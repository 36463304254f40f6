"""Structured Streaming forms of the incremental syncs."""
