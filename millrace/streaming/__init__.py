"""Structured Streaming jobs that consume the sensor topic."""
