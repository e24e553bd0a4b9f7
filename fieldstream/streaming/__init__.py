"""Structured Streaming jobs that write to a warehouse with exactly-once semantics across restarts."""
