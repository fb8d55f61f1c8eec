"""Structured Streaming jobs that incrementally update tables and resume from their checkpoints."""
