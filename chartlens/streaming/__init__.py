"""Structured Streaming over the chart delivery feed, and its jobs."""
