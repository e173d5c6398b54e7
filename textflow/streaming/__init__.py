"""Structured Streaming jobs and readers of their state."""
