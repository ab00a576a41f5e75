"""Structured Streaming versions of the activity reports, kept current as marks arrive."""
