"""Structured Streaming jobs that keep tables current as logs, ratings and tags arrive."""
