"""Structured Streaming jobs over the hourly feed as it arrives."""
