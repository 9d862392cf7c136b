"""Jobs over the source tables: expiry, keys, batches, previews, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import DEFAULT_MONTHS, month_cutoff, parse_period
from tidemark.jobs.common import AS_OF, BATCH_SIZE, PERIOD, SOURCES, STAGING_OF, new_run_id, new_store, read
from tidemark.operators import estimates as est
from tidemark.operators import selection as sel
from tidemark.operators.gaps import key_gaps
from tidemark.operators.purge import staged_keys
from tidemark.operators.replay import replay_monthly_runs
from tidemark.operators.snapshot import snapshot_rows as snapshot_rows_op
from tidemark.plans import checks
from tidemark.plans.archive import as_of_column

TABLES = ("payment_txns", "charge_requests")


def _cutoff():
    return PERIOD.cutoff(as_of_column(AS_OF))


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payment_txns under its declared schema (key and time column checked)."""
    return read(spark, tables_dir, "payment_txns")


def select_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payment_txns rows strictly older than the cutoff."""
    src = read(spark, tables_dir, "payment_txns")
    return sel.select_expired(src, "created_at", _cutoff())


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON snapshot of every expired payment_txns row, beside the run id."""
    src = read(spark, tables_dir, "payment_txns")
    return snapshot_rows_op(sel.select_expired(src, "created_at", _cutoff()), "id",
                            new_run_id("snapshot_rows"))


def validate_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and conflicting keys of both sources; their rows go to quarantine."""
    store = new_store(spark, "quarantine", tables_dir)
    out = []
    for name in TABLES:
        _, key, _ = SOURCES[name]
        bad = checks.quarantine_invalid_keys(store, name, read(spark, tables_dir, name), key,
                                             f"{name}_quarantine")
        out.append(bad.select(F.lit(name).alias("table_name"), "row_key", "reason", "rows", "versions"))
    return _union(out)


def _valid_expired_keys(spark, tables_dir):
    src = read(spark, tables_dir, "payment_txns")
    return sel.valid_expired_keys(src, "id", "created_at", _cutoff())


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10,000 smallest valid expired payment_txns keys."""
    return sel.next_batch(_valid_expired_keys(spark, tables_dir), BATCH_SIZE)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid expired payment_txns key with its batch of 10,000."""
    return sel.assign_batches(_valid_expired_keys(spark, tables_dir), BATCH_SIZE)


def rows_for_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full payment_txns rows of the next batch's keys."""
    src = read(spark, tables_dir, "payment_txns")
    keys = sel.next_batch(sel.valid_expired_keys(src, "id", "created_at", _cutoff()), BATCH_SIZE)
    return sel.rows_for_keys(src, keys, "id")


def validate_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective months, batch size and destination check of every policy."""
    return checks.validate_policies(read(spark, tables_dir, "retention_policies"))


def retention_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy over a known source: cutoff and the counts a run would give."""
    policies = (read(spark, tables_dir, "retention_policies")
                .where(F.col("source_table").isin(*TABLES))
                .select("policy_name", "source_table", "key_column", "time_column",
                        parse_period(F.col("months_setting"), DEFAULT_MONTHS).alias("months"))
                .collect())
    asof = as_of_column(AS_OF)
    rows = []
    for p in policies:
        src = read(spark, tables_dir, p["source_table"])
        cutoff = month_cutoff(asof, int(p["months"]))
        c = checks.dry_run_counts(src, p["key_column"], p["time_column"], cutoff)
        rows.append((p["policy_name"], int(p["months"]), c["rows"], c["expired"], c["retained"],
                     c["null_time"], c["invalid_rows"], c["archivable_keys"]))
    df = spark.createDataFrame(rows, "policy_name string, months int, rows bigint, expired bigint, "
                                     "retained bigint, null_time bigint, invalid_rows bigint, "
                                     "archivable_keys bigint")
    return df.select("policy_name", month_cutoff(asof, F.col("months")).alias("cutoff"),
                     "rows", "expired", "retained", "null_time", "invalid_rows", "archivable_keys")


def expired_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expired rows, keys and amount per source table and UTC month."""
    out = []
    for name in TABLES:
        _, key, time_col = SOURCES[name]
        m = est.expired_by_month(read(spark, tables_dir, name), key, time_col, _cutoff())
        out.append(m.select(F.lit(name).alias("table_name"), "*"))
    return _union(out)


def approx_expired_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated expired rows per source table."""
    rows = []
    for name in TABLES:
        _, _, time_col = SOURCES[name]
        rows.append((name, est.approx_expired_count(read(spark, tables_dir, name), time_col, _cutoff())))
    return spark.createDataFrame(rows, "table_name string, estimate bigint")


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 age in days of expired rows per table."""
    out = []
    for name in TABLES:
        _, _, time_col = SOURCES[name]
        q = est.age_quantiles(read(spark, tables_dir, name), time_col, _cutoff(), as_of_column(AS_OF))
        out.append(q.select(F.lit(name).alias("table_name"), "q", "age_days"))
    return _union(out)


def compare_retention_periods(spark: SparkSession, tables_dir: str, months=(3, 6, 12)) -> DataFrame:
    """Rows that each monthly run would have moved and left under each candidate period."""
    return _union([replay_monthly_runs(read(spark, tables_dir, name), SOURCES[name][2], "ingested_at", list(months))
                   .select(F.lit(name).alias("table_name"), "*") for name in TABLES])


def lost_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of ids that neither a source nor its staged snapshots hold."""
    out = []
    for name in TABLES:
        _, key, _ = SOURCES[name]
        known = read(spark, tables_dir, name).select(F.col(key).alias("row_key")).union(
            staged_keys(read(spark, tables_dir, STAGING_OF[name]), key))
        out.append(key_gaps(known).select(F.lit(name).alias("table_name"), "*"))
    return _union(out)
