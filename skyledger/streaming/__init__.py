"""Structured Streaming jobs for incoming files and the change feed."""
