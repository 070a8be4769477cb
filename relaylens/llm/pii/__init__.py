"""Pseudonymise personal data (PII) with realistic surrogates derived from a key."""

from relaylens.llm.pii.replace import assign_surrogates, replace_personal_data

__all__ = ["assign_surrogates", "replace_personal_data"]
