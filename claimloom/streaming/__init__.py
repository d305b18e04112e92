"""Structured Streaming jobs that commit each micro-batch to the warehouse exactly once."""
