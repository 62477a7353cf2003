"""Scalar functions that build ``Column`` expressions from Spark built-ins, without Python UDFs."""
