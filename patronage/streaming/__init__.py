"""Structured Streaming jobs that keep stored tables and models up to date."""
