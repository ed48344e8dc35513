"""Structured Streaming jobs that maintain current tables from arriving files."""
