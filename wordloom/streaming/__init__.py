"""Structured Streaming jobs with idempotent, versioned sinks."""
