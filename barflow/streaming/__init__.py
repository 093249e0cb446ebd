"""Structured Streaming jobs that keep trade and bar tables current."""
