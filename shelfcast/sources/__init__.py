"""Readers and writers: declared-schema scans and committed table writes."""
