"""Structured Streaming jobs: the sync job and its downstream consumers."""
