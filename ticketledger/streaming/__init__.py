"""Structured Streaming over arriving export files."""
