"""Incremental table updates from a live feed, in batch mode or with Structured Streaming."""
