"""Structured Streaming jobs: continuous loads and counts that survive restarts."""
