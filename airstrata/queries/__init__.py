"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` is a warehouse or an export; see ``sources.inputs``. Queries that write tables
use a new warehouse under ``spark.checkpoint.dir`` and return the written data. The ``sql``
directory contains equivalent DuckDB statements for most queries.
"""
