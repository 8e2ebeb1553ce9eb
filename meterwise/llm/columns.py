"""Column names for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(name: str, df: DataFrame) -> str:
    """``name``, lengthened until no column of ``df`` starts with it."""
    while any(c.lower().startswith(name) for c in df.columns):
        name += "_"
    return name
