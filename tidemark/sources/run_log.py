"""The run log: a queryable history of per-table outcomes.

Rows are only ever appended; the merged view keeps one row per deployment,
table and cutoff, the latest attempt winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.run_results import latest_per_key
from tidemark.sources.tables import TableStore

MERGE_KEY = ["deployment", "table_name", "cutoff"]


def append_run_log(store: TableStore, table: str, rows: DataFrame) -> str:
    """Append run-log rows; earlier rows are never rewritten."""
    return store.append(table, rows)


def merge_run_log(store: TableStore, table: str, rows: DataFrame) -> str:
    """Merge rows into a log keyed by deployment, table and cutoff.

    The new version keeps, per key, the row with the latest invoked_at (then
    the greater invocation id); merging in any order gives the same log.
    Rows with a null cutoff are not merged.
    """
    rows = rows.where(rows["cutoff"].isNotNull())
    if store.exists(table):
        current = store.read(table)
        rows = current.unionByName(rows.select(*current.columns))
    return store.write(table, latest_per_key(rows, MERGE_KEY))
