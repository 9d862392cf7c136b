"""Structured Streaming monitors over staging and run results."""
