"""Structured Streaming jobs over a folder of incoming flow CSV files."""
