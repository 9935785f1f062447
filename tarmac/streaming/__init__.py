"""Structured Streaming jobs: landing, publishing and continuously maintained state."""
