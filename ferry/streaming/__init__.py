"""Structured Streaming jobs: apply the change stream, drain it, keep statistics and a quarantine."""
