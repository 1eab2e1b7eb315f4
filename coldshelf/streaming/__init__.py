"""Continuous archiving with Structured Streaming. Late-arriving rows are never dropped."""
