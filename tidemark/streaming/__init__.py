"""Structured Streaming jobs: usage landing, data-limit, downgrade and ticket alerts."""
