"""Structured Streaming jobs: continuous scoring and drift by upload."""
