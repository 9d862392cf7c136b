"""Run result documents: flattening, status, reports and history.

Each invocation of the archive job leaves one result document with an array
of per-table results.  Documents may be delivered more than once; copies
share the invocation id and are equal, so one row per id is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import (AS_CODED, YANGON, epoch_millis, is_first_day,
                                        iso_instant, period_cutoff, resolve_period)
from tidemark.functions.cells import archive_name as archive_name_expr


def invocations(run_results: DataFrame) -> DataFrame:
    """One document per invocation id."""
    return run_results.dropDuplicates(["invocation_id"])


def _not_ok(r: Column) -> Column:
    return ~F.coalesce(r["ok"], F.lit(False))


def results_elements(run_results: DataFrame) -> DataFrame:
    """One row per element of ``results`` of each distinct invocation.

    Carries the document columns, the element as ``r`` and its ``position``.
    """
    docs = invocations(run_results)
    return docs.select("*", F.posexplode("results").alias("position", "r")).drop("results")


def flatten_run_results(run_results: DataFrame, keep_deployment: bool = False) -> DataFrame:
    """Run-log rows, one per table per invocation."""
    e = results_elements(run_results)
    cols = [
        F.col("invocation_id"),
        F.col("position").cast("int").alias("position"),
        F.col("invoked_at"),
        F.col("r.table").alias("table_name"),
        F.col("r.run_id").alias("run_id"),
        F.col("r.ok").alias("ok"),
        F.col("r.staged").alias("staged"),
        F.col("r.moved").alias("moved"),
        F.col("r.skipped").alias("skipped"),
        iso_instant(F.coalesce(F.col("r.cutoff"), F.col("cutoff"))).alias("cutoff"),
        F.col("cutoff_months"),
        F.col("cutoff_days"),
        F.col("forced_run"),
        F.col("r.file_url").alias("archive_path"),
        F.col("r.error").alias("error"),
    ]
    if keep_deployment:
        cols.insert(1, F.col("deployment"))
    return e.select(*cols)


def run_status(run_results: DataFrame) -> DataFrame:
    """``invocation_id, executed, ok, failed`` per invocation."""
    docs = invocations(run_results)
    results = F.coalesce(F.col("results"), F.array())
    failed = F.size(F.filter(results, _not_ok))
    return docs.select(
        "invocation_id", "executed",
        F.when(F.col("executed"), failed == 0).alias("ok"),
        F.when(F.col("executed"), failed).otherwise(F.lit(0)).cast("int").alias("failed"))


def run_report(run_results: DataFrame) -> DataFrame:
    """The notification content of each executed invocation."""
    docs = invocations(run_results).where(F.col("executed"))
    results = F.coalesce(F.col("results"), F.array())

    def names(pred):
        picked = F.transform(F.filter(results, pred), lambda r: r["table"])
        return F.array_sort(F.array_distinct(F.filter(picked, lambda t: t.isNotNull())))

    total = F.aggregate(results, F.lit(0).cast("bigint"),
                        lambda acc, r: acc + F.coalesce(r["moved"], F.lit(0).cast("bigint")))
    return docs.select(
        "invocation_id", "deployment", "invoked_at", "cutoff",
        F.when(F.exists(results, _not_ok), F.lit("failure")).otherwise(F.lit("success")).alias("status"),
        total.alias("total_moved"),
        names(_not_ok).alias("failed_tables"),
        names(lambda r: F.coalesce(r["skipped"], F.lit(False))).alias("skipped_tables"))


def run_history_by_table(run_results: DataFrame) -> DataFrame:
    """Per deployment and table: attempts, outcomes, rows moved, last cutoffs."""
    rows = flatten_run_results(run_results, keep_deployment=True)
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return rows.groupBy("deployment", "table_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, 1)).alias("ok_runs"),
        F.count(F.when(~ok, 1)).alias("failed_runs"),
        F.count(F.when(ok & F.coalesce(F.col("skipped"), F.lit(False)), 1)).alias("skipped_runs"),
        F.coalesce(F.sum(F.when(ok, F.coalesce(F.col("moved"), F.lit(0)))), F.lit(0))
        .cast("bigint").alias("moved"),
        F.max(F.when(ok, F.col("cutoff"))).alias("last_ok_cutoff"),
        F.max(F.when(~ok, F.col("invoked_at"))).alias("last_failure_at"))


def duplicate_archives(run_results: DataFrame) -> DataFrame:
    """Periods archived more than once for the same deployment and table."""
    rows = flatten_run_results(run_results, keep_deployment=True)
    done = rows.where(F.coalesce(F.col("ok"), F.lit(False))
                      & ~F.coalesce(F.col("skipped"), F.lit(False))
                      & F.col("archive_path").isNotNull() & F.col("cutoff").isNotNull())
    g = done.groupBy("deployment", "table_name", "cutoff").agg(
        F.count(F.lit(1)).alias("archives"),
        F.array_sort(F.collect_set("archive_path")).alias("paths"),
        F.coalesce(F.sum(F.coalesce(F.col("moved"), F.lit(0))), F.lit(0)).cast("bigint").alias("moved"))
    return g.where(F.col("archives") >= 2)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the latest ``(invoked_at, invocation_id, position)`` per key.

    Order-independent: merging in any order or grouping gives the same log.
    """
    order = F.struct("invoked_at", "invocation_id", "position")
    value = F.struct(*[F.col(c) for c in rows.columns if c not in keys])
    g = rows.groupBy(*keys).agg(F.max_by(value, order).alias("_w"))
    return g.select(*keys, "_w.*")


def invocation_cutoffs(run_results: DataFrame, tz: str = YANGON,
                       boundary: str = AS_CODED) -> DataFrame:
    """Distinct invocations with ``as_of`` and the effective mode, period and cutoff."""
    docs = invocations(run_results)
    p = resolve_period(F.col("months_setting"), F.col("days_setting"))
    docs = docs.withColumn("_p", p)
    return docs.select(
        "*", F.col("invoked_at").alias("as_of"),
        F.col("_p.mode").alias("mode"), F.col("_p.period").alias("period"),
        period_cutoff(F.col("invoked_at"), F.col("_p.mode"), F.col("_p.period"), tz, boundary)
        .alias("computed_cutoff")).drop("_p")


def settings_audit(run_results: DataFrame, tz: str = YANGON) -> DataFrame:
    """Reported period and cutoff of executed invocations versus their settings."""
    d = invocation_cutoffs(run_results, tz).where(F.col("executed"))
    reported_cutoff = iso_instant(F.col("cutoff"))
    months, days = F.col("cutoff_months"), F.col("cutoff_days")
    period = F.col("period").cast("double")
    in_mode = F.when(F.col("mode") == "days", days).otherwise(months)
    other = F.when(F.col("mode") == "days", months).otherwise(days)
    mismatch = (~reported_cutoff.eqNullSafe(F.col("computed_cutoff"))
                | in_mode.isNull() | (in_mode != period) | other.isNotNull())
    return d.select(
        "invocation_id", months.alias("reported_months"), days.alias("reported_days"),
        reported_cutoff.alias("reported_cutoff"), "mode", "period", "computed_cutoff",
        F.coalesce(mismatch, F.lit(True)).alias("mismatch"))


def first_day_flags(run_results: DataFrame, tz: str = YANGON) -> DataFrame:
    docs = invocations(run_results)
    first = is_first_day(F.col("invoked_at"), tz)
    return docs.select("invocation_id", first.alias("first_day"), (~first).alias("forced_run"))


def archive_names(run_results: DataFrame) -> DataFrame:
    """Archive file name of every logged run with a run id and table name."""
    e = results_elements(run_results)
    e = e.where(F.col("r.run_id").isNotNull() & F.col("r.table").isNotNull())
    cutoff = iso_instant(F.coalesce(F.col("r.cutoff"), F.col("cutoff")))
    e = e.withColumn("_cut", cutoff).where(F.col("_cut").isNotNull())
    return e.select("invocation_id", F.col("r.run_id").alias("run_id"),
                    archive_name_expr(F.col("r.table"), F.col("_cut"), F.col("invoked_at"),
                                      F.col("r.run_id")).alias("archive_name")).distinct()


def ok_run_ids(run_results: DataFrame) -> DataFrame:
    """Distinct run ids that some result element reports as ok."""
    e = results_elements(run_results)
    return (e.where(F.coalesce(F.col("r.ok"), F.lit(False)) & F.col("r.run_id").isNotNull())
            .select(F.col("r.run_id").alias("run_id")).distinct())


def last_success(run_results: DataFrame, table_name: str) -> DataFrame:
    """The ok element of ``table_name`` with the latest cutoff (then invoked_at)."""
    rows = flatten_run_results(run_results).where(
        (F.col("table_name") == F.lit(table_name)) & F.coalesce(F.col("ok"), F.lit(False))
        & F.col("cutoff").isNotNull())
    order = F.struct("cutoff", "invoked_at", "invocation_id")
    best = rows.agg(F.max_by(F.struct("cutoff", "invoked_at"), order).alias("_w"))
    return best.select("_w.*").where(F.col("cutoff").isNotNull())


def epoch_ms(col) -> Column:
    return epoch_millis(col)
