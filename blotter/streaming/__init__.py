"""Structured Streaming jobs over the incident feed: de-duplicated append, late-aware
hourly counts per district, and scoring of new rows with a stored model."""
