"""DataFrame operators: filters, projections, joins, keyed writes, checks and
aggregations. Each takes and returns DataFrames and adds no action."""
