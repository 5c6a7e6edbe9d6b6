"""Names for columns that an operator adds to a table with columns of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_prefix(table: DataFrame) -> str:
    """Underscores that no column name of ``table`` begins with."""
    prefix = "_"
    while any(name.startswith(prefix) for name in table.columns):
        prefix += "_"
    return prefix
