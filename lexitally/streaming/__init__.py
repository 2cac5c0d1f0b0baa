"""Structured Streaming jobs that update stored results incrementally and resume from checkpoints."""
