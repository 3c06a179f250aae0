"""Structured Streaming jobs over log files and the log topic."""
