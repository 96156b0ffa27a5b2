"""Structured Streaming forms of the derived-state jobs."""
