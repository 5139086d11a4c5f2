"""Domain-independent DataFrame operators: ranking, joins, models and metrics."""
