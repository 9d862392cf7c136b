"""Jobs over the run result documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import cutoffs as cf
from tidemark.jobs.common import LOG_NAMES, SOURCES, new_store, read
from tidemark.operators import gaps
from tidemark.operators import run_results as rr
from tidemark.operators.selection import expired
from tidemark.sources.run_log import append_run_log, merge_run_log


def month_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-based cutoff of every invocation, in both boundary conventions."""
    d = rr.invocations(read(spark, tables_dir, "run_results"))
    t = F.col("invoked_at")
    return d.select("invocation_id", t.alias("as_of"),
                    cf.month_cutoff(t, cf.DEFAULT_MONTHS, cf.YANGON, cf.AS_CODED).alias("cutoff_as_coded"),
                    cf.month_cutoff(t, cf.DEFAULT_MONTHS, cf.YANGON, cf.CALENDAR).alias("cutoff_calendar"))


def day_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-based cutoff of every invocation, in both boundary conventions."""
    d = rr.invocations(read(spark, tables_dir, "run_results"))
    t = F.col("invoked_at")
    return d.select("invocation_id", t.alias("as_of"),
                    cf.day_cutoff(t, cf.DEFAULT_DAYS, cf.YANGON, cf.AS_CODED).alias("cutoff_as_coded"),
                    cf.day_cutoff(t, cf.DEFAULT_DAYS, cf.YANGON, cf.CALENDAR).alias("cutoff_calendar"))


def resolve_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective mode, period and cutoff from each invocation's raw settings."""
    d = rr.invocation_cutoffs(read(spark, tables_dir, "run_results"))
    return d.select("invocation_id", "mode", "period", F.col("computed_cutoff").alias("cutoff"))


def is_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each invocation fell on day 1 in Yangon, and the forced-run flag."""
    return rr.first_day_flags(read(spark, tables_dir, "run_results"))


def settings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported period and cutoff of executed invocations against their settings."""
    return rr.settings_audit(read(spark, tables_dir, "run_results"))


def archive_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive file name of every logged run."""
    return rr.archive_names(read(spark, tables_dir, "run_results"))


def flatten_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log rows, one per table per invocation."""
    return rr.flatten_run_results(read(spark, tables_dir, "run_results"))


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success of each invocation: failed when any table failed."""
    return rr.run_status(read(spark, tables_dir, "run_results"))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification content of each executed invocation."""
    return rr.run_report(read(spark, tables_dir, "run_results"))


def run_history_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment and table: attempts, outcomes and the last good cutoff."""
    return rr.run_history_by_table(read(spark, tables_dir, "run_results"))


def duplicate_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods archived more than once for one deployment and table."""
    return rr.duplicate_archives(read(spark, tables_dir, "run_results"))


def _split_2025(rows: DataFrame):
    cut = cf.iso_instant(F.lit("2025-01-01T00:00:00Z"))
    return rows.where(F.col("invoked_at") < cut), rows.where(~(F.col("invoked_at") < cut))


def write_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the flattened documents to a run-log table in two writes (before
    2025, then the rest) and return the whole history read back."""
    store = new_store(spark, "run_log", tables_dir)
    rows = rr.flatten_run_results(read(spark, tables_dir, "run_results"))
    early, late = _split_2025(rows)
    append_run_log(store, "run_log", early)
    append_run_log(store, "run_log", late)
    return store.read("run_log").select(*rows.columns)


def upsert_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the documents into a log keyed by deployment, table and cutoff
    (latest attempt wins), in two merges, and return the final log."""
    store = new_store(spark, "merged_run_log", tables_dir)
    rows = rr.flatten_run_results(read(spark, tables_dir, "run_results"), keep_deployment=True)
    early, late = _split_2025(rows)
    merge_run_log(store, "merged_run_log", early)
    merge_run_log(store, "merged_run_log", late)
    return store.read("merged_run_log").select(
        "deployment", "table_name", "cutoff", "invocation_id", "invoked_at", "ok", "moved",
        "skipped", "run_id", "error")


def retention_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows older than each table's last successful cutoff still in the source,
    split into late arrivals and others."""
    docs = read(spark, tables_dir, "run_results")
    out = []
    for source, log_name in LOG_NAMES.items():
        best = rr.last_success(docs, log_name).select(
            F.unix_micros("cutoff").alias("c"), F.unix_micros("invoked_at").alias("i")).first()
        if best is None:
            continue
        cutoff, run_at = F.timestamp_micros(F.lit(best["c"])), F.timestamp_micros(F.lit(best["i"]))
        _, _, time_col = SOURCES[source]
        src = read(spark, tables_dir, source)
        overdue = src.where(expired(src, time_col, cutoff))
        counts = overdue.agg(F.count(F.lit(1)).alias("overdue"),
                             F.count(F.when(F.col("ingested_at") >= run_at, 1)).alias("late"))
        out.append(counts.select(F.lit(log_name).alias("table_name"), cutoff.alias("last_cutoff"),
                                 run_at.alias("last_run_at"), "overdue", "late",
                                 (F.col("overdue") - F.col("late")).alias("other")))
    if not out:
        return spark.createDataFrame([], "table_name string, last_cutoff timestamp, last_run_at "
                                         "timestamp, overdue bigint, late bigint, other bigint")
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def archive_retry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export attempts of every run, and which of them was verified."""
    return gaps.retry_history(read(spark, tables_dir, "archive_parts"))


def missed_archive_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a deployment did not archive a table, and when it next did."""
    return gaps.missed_months(read(spark, tables_dir, "run_results"))
