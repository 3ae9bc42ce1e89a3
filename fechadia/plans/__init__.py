"""Ready-to-run queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. It sets the dates and thresholds for
one business question and delegates to the operators, jobs and models. Queries that publish write to
a new directory in the shared workspace and return the data read back from it.

The ``*_SQL`` constant after a query is the equivalent DuckDB SQL, used as a reference in tests.
"""
