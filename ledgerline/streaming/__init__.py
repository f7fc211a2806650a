"""Structured Streaming jobs over ledger extracts."""
