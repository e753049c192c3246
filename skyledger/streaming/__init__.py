"""Structured Streaming jobs that update tables incrementally as landing files arrive."""
