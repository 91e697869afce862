"""Evaluating an expensive parse exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add the result of ``parsed`` (e.g. ``from_json``) as column ``name``.

    The value is produced by a one-element explode.  Filters on a generated
    column stay above the generator, while a filter on an ordinary
    projection is pushed below it with the expression copied in, which
    would parse every row twice.
    """
    return df.select(*[F.col(f"`{c}`") for c in df.columns], F.explode(F.array(parsed)).alias(name))
