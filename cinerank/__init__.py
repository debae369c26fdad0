"""cinerank: Spark jobs over movie-rating data.

The library turns rating files and a title catalogue, as they land, into clean tables. It
ranks the best-rated movies that have enough ratings, finds the customers who rated exactly
those movies and liked them least (the dissenters), and reports each dissenter's own
favourite movie. Every step is a function from DataFrames to DataFrames built from Spark's
own operators, so Catalyst plans the whole chain as one query.

Layout:

* ``functions``  - column expressions: strict integer parsing, trimming, sort orders.
* ``sources``    - readers and parsers for rating files and catalogue lines.
* ``operators``  - relational steps: validation, statistics, joins, ranking.
* ``plans``      - composed reports, the file-to-file job, sinks, merges and exports.
* ``streaming``  - Structured Streaming ingest of landing rating files.
* ``jobs``       - one function per named job, taking ``(spark, tables_dir)``.
* ``cli``        - command line for ingest, merge, upsert, export, streams and the report.
* ``settings``   - recommended Spark settings for these jobs on a cluster.
"""

__version__ = "0.1.0"
