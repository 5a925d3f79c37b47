"""Structured Streaming versions of the landing, cleaning and rollup stages."""
