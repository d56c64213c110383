"""Structured Streaming jobs: running history aggregates kept current as rows land,
an upsert table keyed by applicant, and exactly-once loading of CSV deliveries."""
