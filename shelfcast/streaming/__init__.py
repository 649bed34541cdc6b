"""Structured Streaming over the depletion feed."""
