"""Batch jobs that write output: backfill, daily merge, state rebuild and deployment runs."""
