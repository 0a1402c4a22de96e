"""Structured Streaming jobs for the city feed and point-of-sale (POS) data."""
