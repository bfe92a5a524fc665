"""Structured Streaming jobs over the activity log."""
