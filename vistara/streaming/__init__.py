"""Structured Streaming jobs that keep audience tables current as rows land."""
