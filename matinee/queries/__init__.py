"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a flat DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Each job writes to a new directory under the session's
shared checkpoint directory. Where a result can be expressed in SQL, the function is paired with a DuckDB reference
query, and the tests compare the two.
"""
