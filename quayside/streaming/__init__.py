"""Structured Streaming over a landing zone: newly landed files are applied on each run."""
