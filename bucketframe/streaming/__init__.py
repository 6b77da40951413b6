"""Structured Streaming jobs that keep stored tables and buckets up to date."""
