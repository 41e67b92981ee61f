"""Structured Streaming jobs over saved lookups as they arrive."""
