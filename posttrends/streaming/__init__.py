"""Structured Streaming forms of the archive, flatten and report jobs."""
