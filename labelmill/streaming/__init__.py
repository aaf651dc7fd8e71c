"""Structured Streaming jobs that reuse the batch operators and converge to the batch results."""
