"""Structured Streaming jobs that monitor the incoming search log."""
