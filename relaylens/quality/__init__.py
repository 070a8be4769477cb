"""Source data quality checks: invalid payloads, schema drift, conflicting duplicates, missing and late events."""
