"""Structured Streaming jobs over the order, customer and upload feeds."""
