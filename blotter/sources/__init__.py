"""Readers and writers: the incident feed and lookups, merged extracts, CSV exports,
the de-duplicated incident table and the newest-version table."""
