"""Intermediate tables of the corpus operators: where they are written, and free names for their helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickbars.sources.workdir import RunFolder

__all__ = ["RunFolder", "free_name"]


def free_name(table: DataFrame, name: str) -> str:
    """A name like the given one that no column of the table has."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
