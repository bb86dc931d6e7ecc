"""Sinks: stored reports, CSV import files and outgoing tracker requests."""
