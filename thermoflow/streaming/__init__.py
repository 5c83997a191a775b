"""Structured Streaming jobs: the average job, change flags on a stream, panel refresh."""
