"""Structured Streaming jobs over the live invoice-line feed."""
