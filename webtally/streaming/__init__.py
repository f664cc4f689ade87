"""Structured Streaming jobs that incrementally update the same indicators as the batch jobs."""
