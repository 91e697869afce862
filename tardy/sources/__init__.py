"""Readers and parsers for the raw tables."""
