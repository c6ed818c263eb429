"""Payload decoding, profiling and data quality checks."""
