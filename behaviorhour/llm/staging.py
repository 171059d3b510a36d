"""Helpers for intermediate tables and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from behaviorhour.workspace import staged

__all__ = ["staged", "unused_name"]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
