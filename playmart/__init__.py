"""playmart: a Spark star-schema warehouse for a music-streaming service.

Raw song catalog records and listening-log records are staged, checked and
loaded into one fact table (``songplays``) and four dimensions (``users``,
``songs``, ``artists``, ``time``) with keyed, idempotent writes, and a set of
reports answers questions over the loaded warehouse.

Sub-packages:

* ``functions`` - column expressions (time conversion, calendar parts,
  NULL normalisation, integer parsing, length checks);
* ``sources``   - JSON, delimited-text and parquet readers and writers;
* ``operators`` - filters, projections, joins, keyed writes, checks and
  aggregations over DataFrames;
* ``plans``     - staging, star-table loads, whole-batch loaders and reports;
* ``streaming`` - incremental, file-by-file loads and running reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
