"""Structured Streaming jobs whose results don't depend on late arrival, batching or restarts."""
