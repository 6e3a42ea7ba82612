"""Structured Streaming jobs over the arriving rating rows and feed files."""
