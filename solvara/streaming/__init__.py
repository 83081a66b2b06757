"""Structured Streaming jobs for incoming extracts, filings, outcome reports and logged scores."""
