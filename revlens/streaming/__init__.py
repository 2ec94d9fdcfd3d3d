"""Structured Streaming jobs: review pages and review exports read as streams."""
