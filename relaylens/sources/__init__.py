"""Readers for source tables and seeds, and parsing of payloads into typed columns."""
