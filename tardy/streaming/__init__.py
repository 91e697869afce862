"""Continuous versions of the jobs (Structured Streaming).

Every stream has a checkpoint folder; sinks are either Spark's exactly-once
file sink or ``foreachBatch`` writers that overwrite the folder of their
batch id, so a batch replayed after a crash replaces its own output instead
of adding to it.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB statement of what continuous query ``name`` holds after one increment."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
