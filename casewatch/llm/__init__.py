"""Operators that turn raw text into training data for language models.

Each module implements one operator, which takes and returns DataFrames. ``queries`` applies
them to the tables in a data folder. Nothing else in the library imports this subpackage.
"""
