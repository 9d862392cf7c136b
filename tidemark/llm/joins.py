"""Sending a table to every task only when it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sent_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """Mark a table of narrow rows for a broadcast join if it has no more than `most_rows`.

    A larger one is left to a shuffled join, with the same result. The table is
    counted here, so it should be cheap to read, for example checkpointed.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
