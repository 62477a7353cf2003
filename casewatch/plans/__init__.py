"""Named queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data folder is read-only; queries write any output to a new folder in shared scratch storage.
The ``.sql`` file next to a query contains the equivalent DuckDB SQL. It never runs in production:
it is an independent reference implementation that the tests compare the query against.
"""
