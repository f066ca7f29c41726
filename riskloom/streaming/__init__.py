"""Structured Streaming jobs that incrementally update tables as payments, scores and verdicts arrive."""
