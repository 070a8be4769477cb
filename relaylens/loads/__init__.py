"""Persisted tables and the loads that keep them up to date."""
