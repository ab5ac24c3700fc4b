"""Readers and writers: declared-schema scans, uploaded CSV text, CSV exports and saved models."""
