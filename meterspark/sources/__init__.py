"""Readers and writers for fleet tables, uploaded files, series files, databases and published results."""
