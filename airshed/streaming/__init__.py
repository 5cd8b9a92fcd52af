"""Structured Streaming versions of the report jobs over landed files."""
