"""Readers and writers for input tables, CSV extracts, shared scratch storage and job outputs."""
