"""Relational steps over ratings and the catalogue: validation, statistics, joins, ranking."""
