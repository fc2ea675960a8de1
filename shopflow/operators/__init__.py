"""Reusable DataFrame transforms (batch and streaming)."""
