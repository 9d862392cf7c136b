"""Jobs over the staging tables (one run = the run with the most rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import SOURCES, STAGING_OF, largest_run, new_store, read
from tidemark.operators import payloads as pl
from tidemark.operators import purge as pg
from tidemark.operators import staging_audit as sa
from tidemark.operators.run_results import ok_run_ids
from tidemark.sources import staging as st
from tidemark.sources.schemas import PAYMENT_TXNS, STAGING

STAGINGS = tuple(STAGING_OF.values())


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _per_staging(fn):
    """Apply ``fn(staging_name, staging, source_name)`` to both staging tables."""
    def run(spark, tables_dir):
        out = []
        for source, staging in STAGING_OF.items():
            df = fn(spark, tables_dir, staging, read(spark, tables_dir, staging), source)
            out.append(df.select(F.lit(staging).alias("staging_table"), "*"))
        return _union(out)
    run.__name__, run.__doc__ = fn.__name__, fn.__doc__
    return run


def _txn_run(spark, tables_dir):
    staging = read(spark, tables_dir, "txn_staging")
    run_id = largest_run(staging)
    return staging, run_id, pl.run_rows(staging, run_id)


def payload_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source key of every txn_staging payload."""
    return pl.payload_key(read(spark, tables_dir, "txn_staging"))


def header_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each txn_staging run's header in CSV order."""
    return pl.header_keys(read(spark, tables_dir, "txn_staging"))


def flatten_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's payloads projected onto its header."""
    _, _, run = _txn_run(spark, tables_dir)
    return pl.flatten_payload(run).select("stage_id", "key", "value")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's staging rows as CSV lines with the original cell rule."""
    _, _, run = _txn_run(spark, tables_dir)
    return pl.csv_lines(run, quote_cr=False).select("stage_id", "row_key", "line")


def read_staged_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged payload of one run, in staging order."""
    staging, run_id, _ = _txn_run(spark, tables_dir)
    return st.read_staged_run(staging, run_id)


def staged_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page (10,000 rows) of one run in staging order."""
    staging, run_id, _ = _txn_run(spark, tables_dir)
    return st.staged_page(staging, run_id, 0, 10_000)


def purged_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's staged keys still present in payment_txns."""
    _, _, run = _txn_run(spark, tables_dir)
    return pg.purged_keys(read(spark, tables_dir, "payment_txns"), "id", pg.staged_keys(run))


def purge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payment_txns without one run's staged keys, written as a new version."""
    _, _, run = _txn_run(spark, tables_dir)
    store = new_store(spark, "purge_rows", tables_dir, ["payment_txns"])
    src = store.read("payment_txns", PAYMENT_TXNS)
    store.write("payment_txns", pg.purge_rows(src, "id", pg.staged_keys(run)))
    return store.read("payment_txns", PAYMENT_TXNS)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged and deletable rows per txn_staging run."""
    inv = sa.run_inventory(read(spark, tables_dir, "txn_staging"),
                           read(spark, tables_dir, "payment_txns"), "id")
    return inv.select(F.lit("payment_txns").alias("table_name"), "run_id",
                      F.col("rows").alias("staged"), F.col("keys").alias("staged_keys"),
                      F.col("in_source").alias("moved"), (F.col("rows") == 0).alias("skipped"))


@_per_staging
def staging_run_inventory(spark, tables_dir, staging_name, staging, source):
    """Per staging table and run: rows, keys, repeats, ranges, keys in source."""
    _, key, _ = SOURCES[source]
    inv = sa.run_inventory(staging, read(spark, tables_dir, source), key)
    ok = ok_run_ids(read(spark, tables_dir, "run_results")).withColumn("logged_ok", F.lit(True))
    inv = inv.join(ok, "run_id", "left").withColumn("logged_ok", F.coalesce("logged_ok", F.lit(False)))
    return inv.select("run_id", "rows", "keys", "repeats", "min_key", "max_key", "first_staged",
                      "last_staged", "in_source", "logged_ok")


@_per_staging
def recover_orphaned_runs(spark, tables_dir, staging_name, staging, source):
    """Runs left in staging without an ok result: resume, or only clear."""
    _, key, _ = SOURCES[source]
    inv = sa.run_inventory(staging, read(spark, tables_dir, source), key)
    ok = ok_run_ids(read(spark, tables_dir, "run_results"))
    orphans = inv.join(ok, "run_id", "left_anti")
    action = F.when(F.col("in_source") == 0, F.lit("clear")).otherwise(F.lit("resume"))
    return orphans.select("run_id", "rows", "keys", "in_source", "first_staged", "last_staged",
                          action.alias("action"))


@_per_staging
def duplicate_staged_keys(spark, tables_dir, staging_name, staging, source):
    """Payload ids staged two or more times."""
    return sa.duplicate_staged_keys(staging)


@_per_staging
def case_colliding_headers(spark, tables_dir, staging_name, staging, source):
    """Header keys of a run that differ only by letter case."""
    return pl.case_colliding_headers(staging)


@_per_staging
def payload_schema_drift(spark, tables_dir, staging_name, staging, source):
    """How the payload member names change over staging time."""
    return pl.payload_schema_drift(staging)


@_per_staging
def lossy_cell_audit(spark, tables_dir, staging_name, staging, source):
    """Nested values and numbers a double-based rendering would change."""
    return pl.lossy_cell_audit(staging)


@_per_staging
def approx_distinct_staged_keys(spark, tables_dir, staging_name, staging, source):
    """Exact rows and approximate distinct payload ids per run."""
    return sa.approx_distinct_keys(staging)


def stale_staged_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_staging snapshots that no longer match the current source row."""
    return pg.stale_staged_payloads(read(spark, tables_dir, "txn_staging"),
                                    read(spark, tables_dir, "payment_txns"), "id", PAYMENT_TXNS)


def unchanged_only_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payment_txns after purging only one run's unchanged keys."""
    _, _, run = _txn_run(spark, tables_dir)
    store = new_store(spark, "unchanged_only_purge", tables_dir, ["payment_txns"])
    src = store.read("payment_txns", PAYMENT_TXNS)
    keys = pg.unchanged_only_keys(run, src, "id", PAYMENT_TXNS)
    store.write("payment_txns", pg.purge_rows(src, "id", keys))
    return store.read("payment_txns", PAYMENT_TXNS)


def archive_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and UTF-8 bytes of each txn_staging run's export."""
    return pl.archive_size(read(spark, tables_dir, "txn_staging"))


def clear_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_staging after removing one run, written as a new version."""
    _, run_id, _ = _txn_run(spark, tables_dir)
    store = new_store(spark, "clear_staging", tables_dir, ["txn_staging"])
    st.clear_staging(store, "txn_staging", run_id)
    return store.read("txn_staging", STAGING)


def clear_finished_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_staging without finished runs (logged ok, or purged already)."""
    store = new_store(spark, "clear_finished_staging", tables_dir, ["txn_staging"])
    staging = store.read("txn_staging", STAGING)
    done = sa.runs_finished(staging, read(spark, tables_dir, "payment_txns"), "id",
                            ok_run_ids(read(spark, tables_dir, "run_results")))
    store.write("txn_staging", st.without_runs(staging, done), st.PARTITION_BY)
    return store.read("txn_staging", STAGING)
