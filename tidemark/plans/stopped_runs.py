"""Finishing all runs that stopped on the way, together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import payload_id
from tidemark.operators.purge import stale_staged_payloads
from tidemark.operators.selection import compare_rows
from tidemark.plans.archive import Policy, delete_keys, export_verified, read_source
from tidemark.sources.schemas import STAGING
from tidemark.sources.staging import read_staging, replace_runs
from tidemark.sources.tables import TableStore

GONE, INVALID, CHANGED, UNCHANGED = "gone", "invalid", "changed", "unchanged"


def newest_snapshots(staging: DataFrame, key: str) -> DataFrame:
    """One staging row for each staged key: the one with the greatest stage id."""
    rows = staging.withColumn("_key", payload_id("payload", key)).where("_key is not null")
    newest = rows.groupBy("_key").agg(F.max_by(F.struct(*STAGING.fieldNames()), "stage_id").alias("_row"))
    return newest.select(F.col("_key").alias("row_key"), "_row.*")


def key_states(snapshots: DataFrame, source: DataFrame, key: str, json_columns: tuple[str, ...] = ()) -> DataFrame:
    """``row_key, state, rows``: what became of each snapshot's key in the source.

    It is gone, invalid (its rows differ from each other), changed (its rows differ from the
    snapshot) or unchanged; ``rows`` counts those that hold it now.
    """
    keys = snapshots.select(F.col("row_key").alias(key))
    counts = source.join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    differing = compare_rows(source, key, counts.where("rows > 1")).where("not _equal").select(key, F.lit(True).alias("_differ"))
    stale = stale_staged_payloads(snapshots, source, key, source.schema, json_columns).select(
        F.col("row_key").alias(key), F.lit(True).alias("_stale"))
    state = (F.when(F.col("rows").isNull(), GONE).when(F.col("_differ"), INVALID).when(F.col("_stale"), CHANGED).otherwise(UNCHANGED))
    return (keys.join(counts, key, "left").join(differing, key, "left").join(stale, key, "left")
            .select(F.col(key).alias("row_key"), state.alias("state"), F.coalesce("rows", F.lit(0)).alias("rows")))


def finish_stopped_runs(store: TableStore, policy: Policy, finished: DataFrame, name: str,
                        json_columns: tuple[str, ...] = ()) -> DataFrame:
    """Archive, purge and clear whatever the policy's stopped runs have left in staging.

    ``finished`` lists the ``run_id`` of runs that ended well, which are left alone.  Of each key
    that the others staged, the newest snapshot counts.  Those of keys that are gone from the
    source, or unchanged there, go into one archive, ``name``; once that is verified, the unchanged
    keys are deleted.  Keys that changed or are invalid stay in the source for a later run, so each
    key ends in the source or in the archive.  Then all rows with a key leave staging.

    Returns ``staging_table, keys, gone, invalid, changed, unchanged, rows_deleted``, one row, or
    none if no key was staged.
    """
    stopped = read_staging(store, policy.staging).join(finished.select("run_id"), "run_id", "left_anti").select(*STAGING.fieldNames())
    snapshots = newest_snapshots(stopped, policy.key).checkpoint()
    source = read_source(store, policy)
    states = key_states(snapshots, source.drop(policy.day_col) if policy.day_col else source, policy.key, json_columns).checkpoint()
    count = {s: F.count(F.when(F.col("state") == s, 1)).alias(s) for s in (GONE, INVALID, CHANGED, UNCHANGED)}
    deleted = F.coalesce(F.sum(F.when(F.col("state") == UNCHANGED, F.col("rows"))), F.lit(0)).alias("rows_deleted")
    summary = states.agg(F.count(F.lit(1)).alias("keys"), *count.values(), deleted).where("keys > 0").select(
        F.lit(policy.staging).alias("staging_table"), "*").checkpoint()
    found = summary.first()
    if found is None:
        return summary
    if records := found[GONE] + found[UNCHANGED]:
        archived = snapshots.join(states.where(F.col("state").isin(GONE, UNCHANGED)), "row_key", "left_semi")
        export_verified(store.spark, archived.withColumn("run_id", F.lit(name)), name, f"{policy.destination.rstrip('/')}/{name}",
                        records, policy)
        delete_keys(store, policy, states.where(F.col("state") == UNCHANGED).select("row_key"))
    runs = [r["run_id"] for r in stopped.select("run_id").distinct().collect()]
    keyless = stopped.where(payload_id("payload", policy.key).isNull())
    replace_runs(store, policy.staging, runs, keyless)
    return summary
