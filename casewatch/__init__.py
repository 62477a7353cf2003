"""Disease-surveillance analytics on Apache Spark, from raw extracts to reports."""

__version__ = "0.1.0"
