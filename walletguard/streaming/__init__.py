"""Structured Streaming jobs over the raw transfer feed."""
