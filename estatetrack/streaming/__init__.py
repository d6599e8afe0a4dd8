"""Structured Streaming jobs that keep the snapshot and the change sets current."""
