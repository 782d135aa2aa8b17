"""Readers and writers of the raw extracts and of the layered tables."""
