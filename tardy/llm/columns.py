"""Column helpers for array work inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_by(text: Column, separators: str) -> Column:
    """Words of ``text`` between runs of the regular-expression class ``separators``."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def indices(size: Column) -> Column:
    """0 to ``size`` - 1; empty if there are none."""
    return F.when(size > 0, F.sequence(F.lit(0), size.cast("int") - 1)).otherwise(
        F.array().cast("array<int>"))
