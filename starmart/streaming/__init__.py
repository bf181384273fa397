"""Structured Streaming jobs over the daily sales delta feed."""
