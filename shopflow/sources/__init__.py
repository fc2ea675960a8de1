"""Readers: tables, record feeds, CSV exports and stream replays."""
