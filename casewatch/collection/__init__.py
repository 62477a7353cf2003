"""Data collection from portal files and stored news searches."""
