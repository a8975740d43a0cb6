"""Joining many rows with a table that has each key once."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a table that Spark may well send to all tasks.
FEW = 100_000


def as_lookup(keyed: DataFrame) -> DataFrame:
    """``keyed``, to be joined by hashing its rows rather than by sorting those of the other side.

    Sorting holds all rows of a key in one task, and one user may have a tenth of all
    plays.  A table with few rows is left as it is, since Spark copies it to each task.
    """
    return keyed.hint("shuffle_hash") if keyed.count() > FEW else keyed
