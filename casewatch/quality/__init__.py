"""Data quality: raw file profiles, differences between files and the effects of cleaning."""
