"""Runnable jobs. Each takes ``(spark, tables_dir)``: ``tables_dir`` is a folder
of parquet tables (``song_records``, ``log_records`` and the ``stored_*``
warehouse tables), and the job returns a DataFrame over them.

Jobs whose result can be stated in SQL carry that SQL beside them as a
module constant ending in ``_SQL``. The SQL runs in DuckDB over the same
parquet tables, registered as views under their names, and the test suite
compares the two.
"""
