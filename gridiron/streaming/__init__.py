"""Structured Streaming jobs over the live play feed."""
