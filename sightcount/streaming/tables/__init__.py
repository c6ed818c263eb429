"""Streaming jobs that incrementally maintain tables of captures, counts and visits."""
