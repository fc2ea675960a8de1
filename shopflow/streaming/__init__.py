"""Structured Streaming jobs, their feeds, runners and metrics."""
