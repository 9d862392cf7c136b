"""Running every retention policy, and the daily trigger around it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import (AS_CODED, DEFAULT_DAYS, DEFAULT_MONTHS, YANGON,
                                        is_first_day, parse_period)
from tidemark.plans.archive import (Outcome, Period, Policy, as_of_column, export_policy,
                                    purge_exported, run_id_for)
from tidemark.sources.schemas import RESULT_ELEMENT_TYPE, RUN_RESULTS, TABLE_RESULT
from tidemark.sources.tables import TableStore

NOT_FIRST_DAY = "not-first-day-yangon"


def _settings(store: TableStore, months_setting, days_setting, policy_months) -> Period:
    """Effective period of one policy: run-level days win over all months; a
    policy's own non-empty months setting replaces the run-level months."""
    spark = store.spark
    use_days = days_setting is not None and days_setting != ""
    use_policy = policy_months is not None and policy_months != ""
    if use_days:
        raw, default, mode = days_setting, DEFAULT_DAYS, "days"
    else:
        raw, default, mode = (policy_months if use_policy else months_setting), DEFAULT_MONTHS, "months"
    n = spark.range(1).select(parse_period(F.lit(raw).cast("string"), default)).first()[0]
    return Period(mode, int(n))


def _run_policies(store: TableStore, policies: Iterable[Row | dict], invocation_id: str, as_of,
                  months_setting, days_setting, boundary: str, tz: str,
                  destination_root: str | None, schemas: dict | None) -> list[Outcome]:
    out = []
    for p in policies:
        p = p.asDict() if isinstance(p, Row) else dict(p)
        dest = p.get("destination")
        folder = None
        if dest:
            folder = f"{destination_root.rstrip('/')}/{dest}" if destination_root else dest
        policy = Policy(name=p["policy_name"], source=p["source_table"], key=p["key_column"],
                        time_col=p["time_column"], staging=p["staging_table"], destination=folder,
                        schema=(schemas or {}).get(p["source_table"]))
        run_id = run_id_for(invocation_id, policy.name)
        try:
            period = _settings(store, months_setting, days_setting, p.get("months_setting"))
        except Exception as e:  # an unusable period fails its own policy only
            out.append(Outcome(policy, run_id, as_of_column(as_of), None))
            out[-1].fail(e)
            continue
        out.append(export_policy(store, policy, as_of, Period(period.mode, period.n, boundary, tz), run_id))
    purge_exported(store, out)
    return out


def _table_results(store: TableStore, outcomes: list[Outcome], invocation_id: str, log_table: str | None) -> DataFrame:
    result = store.spark.createDataFrame([], TABLE_RESULT)
    for o in outcomes:
        result = result.unionByName(o.result(store.spark))
    result = result.select(F.lit(invocation_id).alias("invocation_id"), "*")
    if log_table:
        store.append(log_table, result)
    return result


def archive_tables(store: TableStore, policies: Iterable[Row | dict], invocation_id: str, as_of,
                   months_setting=None, days_setting=None, boundary: str = AS_CODED,
                   tz: str = YANGON, log_table: str | None = None,
                   destination_root: str | None = None, schemas: dict | None = None) -> DataFrame:
    """Archive by every policy under one invocation.

    All policies are exported and verified before any source changes, and each
    source is then purged once, so no policy's result depends on another.

    A policy with no destination or a missing source table fails before any
    data is touched; a failing policy is recorded and the others still run.
    Each policy gets its own run id, derived from the invocation id.
    """
    outcomes = _run_policies(store, policies, invocation_id, as_of, months_setting, days_setting, boundary, tz,
                             destination_root, schemas)
    return _table_results(store, outcomes, invocation_id, log_table)


def _iso_millis(instant: Column) -> Column:
    """ISO-8601 text in UTC with milliseconds, whatever the session's time zone."""
    return F.to_csv(F.struct(instant), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"})


def _element(o: Outcome) -> Column:
    folder = o.policy.destination
    values = {"ok": o.error is None, "table": o.policy.name, "moved": o.moved, "skipped": o.skipped,
              "file_url": f"{folder.rstrip('/')}/{o.name}" if o.exported else None, "folder_url": folder,
              "error": o.error, "run_id": o.run_id, "staged": o.staged}
    return F.struct(*[(_iso_millis(o.cutoff) if f.name == "cutoff" else F.lit(values[f.name])).cast(f.dataType).alias(f.name)
                      for f in RESULT_ELEMENT_TYPE.fields])


def result_document(spark: SparkSession, outcomes: list[Outcome] | None, **values) -> DataFrame:
    """One invocation as a row of the run results, which reports and recovery read.

    ``values`` are its other columns, as plain values or Columns; those left out
    are null, and so are the results of an invocation that did not run.
    """
    if outcomes is not None:
        values["results"] = F.array(*map(_element, outcomes))
    return spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in RUN_RESULTS.fields])


def scheduled_archive_run(store: TableStore, policies, invocation_id: str, as_of,
                          months_setting=None, days_setting=None, force_setting=None,
                          boundary: str = AS_CODED, tz: str = YANGON,
                          log_table: str | None = None, invocation_table: str | None = None,
                          destination_root: str | None = None, schemas: dict | None = None,
                          results_table: str | None = None, deployment: str | None = None) -> DataFrame:
    """Run every policy only on day 1 in ``tz`` or when forced.

    ``force_setting`` forces a run when it is exactly ``1`` or ``true`` in any
    case.  Returns one invocation row; skipped invocations have
    ``executed = false`` and reason ``not-first-day-yangon``.  With a
    ``results_table``, the invocation's result document is appended there.
    """
    spark = store.spark
    asof = as_of_column(as_of)
    first = bool(spark.range(1).select(is_first_day(asof, tz)).first()[0])
    forced = force_setting is not None and (force_setting == "1" or force_setting.lower() == "true")
    schema = ("invocation_id string, executed boolean, reason string, cutoff timestamp, "
              "cutoff_months int, cutoff_days int, forced_run boolean, tables int, failed int, ok boolean")
    document = dict(invocation_id=invocation_id, deployment=deployment, invoked_at=asof, months_setting=months_setting,
                    days_setting=days_setting, force_setting=force_setting)
    if not first and not forced:
        outcomes = None
        document |= dict(executed=False, reason=NOT_FIRST_DAY)
        row = spark.createDataFrame([(invocation_id, False, NOT_FIRST_DAY, None, None, None, None,
                                      None, None, None)], schema)
    else:
        run_period = _settings(store, months_setting, days_setting, None)
        cutoff = Period(run_period.mode, run_period.n, boundary, tz).cutoff(asof)
        outcomes = _run_policies(store, policies, invocation_id, asof, months_setting, days_setting, boundary, tz,
                                 destination_root, schemas)
        _table_results(store, outcomes, invocation_id, log_table)
        failed = sum(o.error is not None for o in outcomes)
        document |= dict(executed=True, cutoff=_iso_millis(cutoff), cutoff_months=run_period.months,
                         cutoff_days=run_period.days, forced_run=not first)
        row = spark.createDataFrame(
            [(invocation_id, True, None, run_period.months, run_period.days, not first,
              len(outcomes), failed, failed == 0)],
            "invocation_id string, executed boolean, reason string, cutoff_months int, "
            "cutoff_days int, forced_run boolean, tables int, failed int, ok boolean")
        row = row.withColumn("cutoff", cutoff).select(*[c.split(" ")[0] for c in schema.split(", ")])
    if invocation_table:
        store.append(invocation_table, row)
    if results_table:
        store.append(results_table, result_document(spark, outcomes, **document))
    return row
