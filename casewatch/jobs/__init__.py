"""Batch jobs that update the case table and report on it. All jobs are safe to rerun."""
