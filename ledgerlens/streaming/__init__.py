"""Structured Streaming jobs that keep features and scores current as new rows land."""
