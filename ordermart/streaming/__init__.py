"""Structured Streaming jobs: continuous staging of the order feed and running
per-day order counts, both exactly-once across restarts via checkpoints."""
