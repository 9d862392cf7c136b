"""Checks before and after a run: policies, dry runs, quarantine, audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import DEFAULT_BATCH_SIZE, DEFAULT_MONTHS, parse_period
from tidemark.operators.keys import invalid_keys, invalid_rows
from tidemark.operators.payloads import run_rows
from tidemark.operators.purge import staged_keys
from tidemark.operators.selection import ROW, compare_rows, expired, key_counts
from tidemark.plans.archive import Policy, finalize_run
from tidemark.sources.staging import read_staging
from tidemark.sources.tables import TableStore


def validate_policies(policies: DataFrame) -> DataFrame:
    """Effective months, batch size and destination check of each policy."""
    batch = F.coalesce(F.col("batch_size"), F.lit(DEFAULT_BATCH_SIZE))
    dest_ok = F.col("destination").isNotNull() & (F.col("destination") != "")
    batch_ok = batch >= 1
    return policies.select(
        "policy_name", parse_period(F.col("months_setting"), DEFAULT_MONTHS).alias("months"),
        batch.cast("int").alias("batch_size"), dest_ok.alias("destination_ok"),
        batch_ok.alias("batch_ok"), (dest_ok & batch_ok).alias("valid"))


def dry_run_counts(df: DataFrame, key: str, time_col: str, cutoff: Column) -> dict:
    """Counts a run at ``cutoff`` would produce; nothing is written.

    Returns ``rows, expired, retained, null_time, invalid_rows,
    archivable_keys`` (only these scalars reach the driver).
    """
    counts = key_counts(df, key, time_col, cutoff)
    has_key = F.col(key).isNotNull()
    c = counts.agg(
        F.sum("_n").alias("rows"), F.sum("_old").alias("expired"), F.sum("_timeless").alias("null_time"),
        F.sum(F.when(~has_key, F.col("_n"))).alias("no_key"),
        F.count(F.when(has_key & (F.col("_n") == 1) & (F.col("_old") == 1), 1)).alias("single")).first()
    repeated = counts.where(has_key & (F.col("_n") > 1))
    compared = compare_rows(df, key, repeated).select(key, "_equal", F.col(f"{ROW}.{time_col}").alias(time_col))
    r = compared.join(repeated.select(key, "_n"), key).agg(
        F.sum(F.when(~F.col("_equal"), F.col("_n"))).alias("conflicting"),
        F.count(F.when(F.col("_equal") & expired(compared, time_col, cutoff), 1)).alias("valid")).first()
    rows, old = c["rows"] or 0, c["expired"] or 0
    return {"rows": rows, "expired": old, "retained": rows - old, "null_time": c["null_time"] or 0,
            "invalid_rows": (c["no_key"] or 0) + (r["conflicting"] or 0),
            "archivable_keys": c["single"] + r["valid"]}


def quarantine_invalid_keys(store: TableStore, table: str, df: DataFrame, key: str,
                            quarantine: str) -> DataFrame:
    """Write rows with a null or conflicting key to ``quarantine``; return the
    per-key summary ``row_key, reason, rows, versions``."""
    store.write(quarantine, invalid_rows(df, key).select(*df.columns))
    return invalid_keys(store.read(quarantine, df.schema), key)


def purge_audit(store: TableStore, policy: Policy, run_id: str) -> DataFrame:
    """Finalize a run and prove nothing unstaged left and nothing staged stayed."""
    before = store.read(policy.source, policy.schema)
    staging = read_staging(store, policy.staging)
    run_ids = staged_keys(run_rows(staging, run_id), policy.key)
    finalize_run(store, policy, run_id)
    after = store.read(policy.source, policy.schema)
    k = policy.key
    before_keys = before.select(F.col(k).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
    after_keys = after.select(F.col(k).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
    deleted = before_keys.join(after_keys, "row_key", "left_anti")
    deleted_keys = deleted.count()
    deleted_rows = before.count() - after.count()
    unarchived = deleted.join(run_ids, "row_key", "left_anti").count()
    remaining = after_keys.join(run_ids, "row_key", "left_semi").count()
    return store.spark.createDataFrame(
        [(run_id, deleted_keys, deleted_rows, unarchived, remaining)],
        "run_id string, deleted_keys bigint, deleted_rows bigint, unarchived bigint, remaining bigint")
