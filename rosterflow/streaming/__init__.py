"""Structured Streaming jobs: keep outputs current as files land."""
