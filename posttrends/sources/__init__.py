"""Readers for the raw feed and the flat tables."""
