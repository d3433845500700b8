"""Structured Streaming jobs that keep the cleaned adverts and summaries current."""
