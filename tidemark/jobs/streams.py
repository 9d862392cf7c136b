"""Streaming jobs: each runs its monitor until the input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import new_store, table_path
from tidemark.sources.tables import is_folder
from tidemark.streaming import monitors


def _arrivals(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str | None]:
    """Where a table's files arrive: in its own folder, or as one file among other tables."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return {"source": path, "file_glob": None}
    return {"source": tables_dir, "file_glob": f"{name}.parquet"}


def staging_stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows, keys and last staging time per run, tracked as a stream."""
    root = new_store(spark, "staging_stream_monitor", tables_dir).root
    q = monitors.track_staging(spark, sink=f"{root}/tracked", checkpoint=f"{root}/checkpoint",
                               **_arrivals(spark, tables_dir, "txn_staging"))
    q.awaitTermination()
    return monitors.staging_totals(spark, f"{root}/tracked")


def run_results_stream_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per failed table per invocation, tracked as a stream."""
    root = new_store(spark, "run_results_stream_failures", tables_dir).root
    q = monitors.track_failures(spark, sink=f"{root}/alerts", checkpoint=f"{root}/checkpoint",
                                **_arrivals(spark, tables_dir, "run_results"))
    q.awaitTermination()
    return monitors.failure_alerts(spark, f"{root}/alerts")
