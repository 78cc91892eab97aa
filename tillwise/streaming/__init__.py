"""Continuous pick-up of landed feed files with Structured Streaming."""
