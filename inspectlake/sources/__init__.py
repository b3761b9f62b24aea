"""Readers for the lake, the raw API records and the run log."""
