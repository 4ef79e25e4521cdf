"""Readers and parsers for the raw tables, with quarantine of bad lines."""
