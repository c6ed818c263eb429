"""Streaming jobs that monitor producers, topics and consumers."""
