"""Named batch queries over a folder of tables.

Every query takes ``(spark, tables_dir)``, reads the raw tables it needs
from ``<tables_dir>/<table>.parquet`` and returns a DataFrame.  Queries whose
job writes tables (quarantine, result log, clean registry) run that job in
a fresh folder below the session's checkpoint folder and return what was
written.  Reference SQL for DuckDB, where a query's result can be stated
in SQL, sits beside the code as ``<query>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
