"""tardy: public-transport delay analytics on Apache Spark.

The package turns realtime feed snapshots and the update log derived from
them into per-stop, per-window mean delays, joins them to the stop
registry, and serves the latest state of every stop as a leaderboard, a
map heat grid and coverage figures.  Every job is a DataFrame plan that
runs unchanged in batch (history, backfill) and Structured Streaming.

Layout:
    sources/    readers and parsers for the raw tables (update log, stop
                registry, landed snapshots, delivered result frames)
    functions/  column expressions (delay extraction, JSON forms, labels,
                map projection)
    operators/  reusable DataFrame -> DataFrame building blocks
                (window means, registry join, latest-per-stop, top-k,
                heat grid, sketches, data-quality checks)
    plans/      the named batch queries over a folder of tables
    streaming/  continuous versions of the jobs, with checkpoints
    cli         ``python -m tardy.cli ingest|delays|serve`` (batch or --stream)
    sources.kafka  record adapters for reading and publishing Kafka topics
"""

__version__ = "0.1.0"
