"""Readers and writers for input datasets, CSV extracts, remote files and stored tables."""
