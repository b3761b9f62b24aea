"""Structured Streaming jobs over raw records and citation rows."""
