"""Structured Streaming versions of the jobs that can be computed incrementally."""
