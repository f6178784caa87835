"""Structured Streaming jobs: scans, search events and transaction files as they arrive."""
