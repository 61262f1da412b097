"""Structured Streaming jobs over delivered activity-log files."""
