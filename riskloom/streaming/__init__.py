"""Structured Streaming jobs that keep monitoring results current as live rows arrive."""
