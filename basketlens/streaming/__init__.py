"""Structured Streaming jobs over the incoming order-line and session feeds."""
