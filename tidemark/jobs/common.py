"""Shared settings and helpers of the ready-to-run jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.archive import Period, Policy, run_id_for
from tidemark.sources.schemas import (ARCHIVE_PARTS, CHARGE_REQUESTS, PAYMENT_TXNS, POLICIES, RUN_RESULTS,
                                      SOURCES, STAGING, STAGING_OF)
from tidemark.sources.tables import TableStore, path_exists, scan_table, work_root

# The moment the jobs evaluate retention at: the daily trigger of 1 July 2025
# in Yangon (17:35 UTC on 30 June).
AS_OF = "2025-06-30T17:35:00Z"
PERIOD = Period()
BATCH_SIZE = 10_000

SCHEMAS = {"payment_txns": PAYMENT_TXNS, "charge_requests": CHARGE_REQUESTS,
           "txn_staging": STAGING, "charge_staging": STAGING,
           "run_results": RUN_RESULTS, "retention_policies": POLICIES, "archive_parts": ARCHIVE_PARTS}

# Run-log names of the two source tables, as the result documents use them.
LOG_NAMES = {"payment_txns": "Transactions", "charge_requests": "ChargeRequests"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a known table under its declared schema."""
    path = table_path(tables_dir, name)
    if name in SOURCES:
        schema, key, time_col = SOURCES[name]
        return scan_table(spark, path, schema, key, time_col)
    return scan_table(spark, path, SCHEMAS[name])


def new_store(spark: SparkSession, job: str, tables_dir: str, names=()) -> TableStore:
    """A fresh run folder whose tables start from the given input tables."""
    root = f"{work_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
    bases = {n: table_path(tables_dir, n) for n in names
             if path_exists(spark, table_path(tables_dir, n))}
    return TableStore(spark, root, bases)


def policy(source: str, destination: str | None = None) -> Policy:
    schema, key, time_col = SOURCES[source]
    return Policy(name=source, source=source, key=key, time_col=time_col,
                  staging=STAGING_OF[source], destination=destination, schema=schema)


def largest_run(staging: DataFrame) -> str:
    """The run with the most staging rows (ties: the smallest run id)."""
    row = staging.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()
    if row is None:
        raise ValueError("staging holds no runs")
    return row["run_id"]


def new_run_id(job: str) -> str:
    return run_id_for(job, AS_OF)
