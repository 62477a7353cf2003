"""Epidemiological measures.

By convention, a ``cases`` argument is the decoded case table. A ``raw`` argument holds raw
notification rows, which the function deduplicates into cases, reading only the columns it needs.
"""
