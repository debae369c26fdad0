"""Structured Streaming over rating files as they land."""
