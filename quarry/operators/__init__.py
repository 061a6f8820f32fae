"""General DataFrame operators: projection, filtering, joins, aggregation, ordering,
sampling, numbering, exact and approximate statistics, and user-function hooks."""
