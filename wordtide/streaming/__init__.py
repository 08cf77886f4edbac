"""Structured Streaming jobs of the word-count service: the counting streams,
their queryable views, alerts, side outputs and the standing query."""
