"""The staging table: run-scoped JSON snapshots, partitioned by ``run_id``.

Staging is append-only while a run is in progress; rows of one run are only
ever removed by a new staging version without that run's partition.  Reading one
run prunes to its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.selection import with_rank
from tidemark.operators.snapshot import row_snapshot
from tidemark.sources.schemas import STAGING
from tidemark.sources.tables import TableStore

PARTITION_BY = ["run_id"]


def read_staging(store: TableStore, table: str) -> DataFrame:
    return store.read(table, STAGING)


def read_staged_run(staging: DataFrame, run_id: str) -> DataFrame:
    """``stage_id, payload`` of one run (exact match) in staging order."""
    return (staging.where(F.col("run_id") == F.lit(run_id))
            .select("stage_id", "payload").orderBy("stage_id"))


def staged_page(staging: DataFrame, run_id: str, page: int, size: int = 10_000) -> DataFrame:
    """Zero-based page of a run in staging order (ranks page*size+1 .. +size)."""
    if page < 0 or size < 1:
        raise ValueError("page must be >= 0 and size >= 1")
    return read_staged_run(staging, run_id).offset(page * size).limit(size)


def append_snapshots(store: TableStore, table: str, snaps: DataFrame, run_id: str) -> tuple[int, int]:
    """Append snapshots of one run: ``(row_key, row)`` with rows of the source, or ``(row_key, payload)``.

    Returns the number of rows added and the largest stage id before the
    append (new rows have larger ids).

    ``row_key`` must be unique in ``snaps``.  New stage ids follow the largest
    existing one without gaps, in key order.  Spark reads its input twice to put it
    in order, so rows are written as JSON after that.
    """
    ranked = with_rank(snaps, "row_key")
    payload = F.col("payload") if "payload" in snaps.columns else row_snapshot(F.col("row"))
    added = ranked.agg(F.max("rank")).first()[0] or 0
    if added == 0:
        return 0, 0
    top = 0
    if store.exists(table):
        top = read_staging(store, table).agg(F.max("stage_id")).first()[0] or 0
    store.append(table, ranked.select(
        (F.lit(top) + F.col("rank")).cast("bigint").alias("stage_id"), F.lit(run_id).alias("run_id"),
        payload.alias("payload"), F.current_timestamp().alias("staged_at")), PARTITION_BY)
    return int(added), int(top)


def without_runs(staging: DataFrame, runs: DataFrame) -> DataFrame:
    """Staging minus every row of the listed ``run_id`` values."""
    return staging.join(runs.select("run_id"), "run_id", "left_anti").select(*STAGING.fieldNames())


def replace_runs(store: TableStore, table: str, run_ids: list[str], rows: DataFrame) -> str:
    """Write a staging version in which ``rows`` take the place of all rows of ``run_ids``."""
    if store.is_partitioned(table, "run_id"):
        return store.replace_partitions(table, "run_id", run_ids, rows)
    rest = read_staging(store, table).where(~F.col("run_id").isin(run_ids))
    return store.write(table, rest.unionByName(rows), PARTITION_BY)


def clear_staging(store: TableStore, table: str, run_id: str) -> str:
    """Write a staging version without ``run_id``; other runs stay unchanged.

    Only the run's partition is dropped, where staging is stored by run.
    """
    if store.is_partitioned(table, "run_id"):
        return store.replace_partitions(table, "run_id", [run_id])
    rest = read_staging(store, table).where(F.col("run_id") != F.lit(run_id))
    return store.write(table, rest, PARTITION_BY)
