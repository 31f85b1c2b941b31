"""Structured Streaming jobs: continuous staging and the running per-batch profile."""
