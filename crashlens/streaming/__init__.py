"""Structured Streaming jobs: first impacts and reports kept current as data arrives."""
