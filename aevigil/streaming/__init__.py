"""Structured Streaming jobs that keep the seven summaries current."""
