"""Archive runs: stage, export, verify, purge, clean up, log.

The order is fixed so that no row can leave a source unless it is in a
verified archive:

1. stage   append snapshots of valid expired keys the run lacks (staging is
           written before anything else changes, so a crash can duplicate
           staging rows but never lose source rows);
2. export  write the run's staging rows as a CSV archive (kept if an
           earlier attempt of the same run already wrote one that verifies);
3. verify  reconcile the archive with staging; stop here unless it matches;
4. purge   write a new source version without the run's staged keys;
5. clean   write a new staging version without the run;
6. log     append the outcome row to the run log.

A retry with the same ``run_id`` resumes: it stages only missing keys and
re-exports only when no verified archive exists.  All tables live in a
``TableStore``; every rewrite is a new version, nothing is deleted.  Payloads are
costly to parse, so a run's parsed rows are kept in a folder until its keys are purged.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidemark.functions.cells import archive_name as archive_name_expr
from tidemark.functions.payload import payload_id
from tidemark.functions.cutoffs import (AS_CODED, DEFAULT_MONTHS, YANGON, day_cutoff,
                                        floor_div, iso_instant, month_cutoff)
from tidemark.operators.payloads import parsed_rows, run_rows
from tidemark.operators.purge import purge_rows, purged_keys, staged_keys, unchanged_only_keys
from tidemark.operators.reconcile import reconcile
from tidemark.operators.selection import check_batch_size, valid_expired_rows
from tidemark.sources.archive import run_header, write_archive
from tidemark.sources.schemas import TABLE_RESULT
from tidemark.sources.staging import append_snapshots, clear_staging, read_staging
from tidemark.sources.tables import TableStore, path_exists, rename_folder


@dataclass(frozen=True)
class Policy:
    """What to archive: a source table, its key and time column, its staging
    table and the folder that receives archives.

    Set ``ignores_case`` if whoever reads the archives takes column names that
    differ only by letter case for one; runs with such columns are then refused.
    With ``unchanged_only``, a row that changed after it was staged stays in the
    source, to be archived again by the next run.  ``day_col`` names the column by
    which the source is partitioned, if it is stored by the UTC date of ``time_col``:
    runs then read and rewrite single days.  With ``tell_null``, archives write an empty
    text as ``""``, so that a restored row has its nulls and empty texts where they were.
    """
    name: str
    source: str
    key: str
    time_col: str
    staging: str
    destination: str | None
    schema: StructType | None = None
    ignores_case: bool = False
    unchanged_only: bool = False
    day_col: str | None = None
    tell_null: bool = False


@dataclass(frozen=True)
class Period:
    """A retention period: ``months`` or ``days`` with a whole count >= 1."""
    mode: str = "months"
    n: int = DEFAULT_MONTHS
    boundary: str = AS_CODED
    tz: str = YANGON

    def __post_init__(self):
        if self.mode not in ("months", "days"):
            raise ValueError(f"mode must be months or days, got {self.mode!r}")
        if self.n < 1:
            raise ValueError(f"period must be at least 1, got {self.n}")

    def cutoff(self, as_of: Column) -> Column:
        if self.mode == "days":
            return day_cutoff(as_of, self.n, self.tz, self.boundary)
        return month_cutoff(as_of, self.n, self.tz, self.boundary)

    @property
    def months(self) -> int | None:
        return self.n if self.mode == "months" else None

    @property
    def days(self) -> int | None:
        return self.n if self.mode == "days" else None


def as_of_column(as_of) -> Column:
    """An instant from ISO-8601 text (UTC when no offset) or a Column."""
    return as_of if isinstance(as_of, Column) else iso_instant(F.lit(str(as_of)))


def run_id_for(*parts: str) -> str:
    """A stable run id derived from its parts, so a retry finds its own run."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, "tidemark:" + ":".join(parts)))


def read_source(store: TableStore, policy: Policy) -> DataFrame:
    """The policy's source, with the day column if it is stored by day."""
    held = store.columns(policy.source)  # a declared schema would add missing columns as nulls
    for c in filter(None, (policy.key, policy.time_col, policy.day_col)):
        if c not in held:
            raise ValueError(f"{policy.source}: column {c!r} is missing")
    schema = policy.schema
    if schema and policy.day_col and policy.day_col not in schema.fieldNames():
        schema = StructType([*schema.fields, StructField(policy.day_col, DateType())])
    return store.read(policy.source, schema)


def _staging(store: TableStore, policy: Policy) -> DataFrame | None:
    return read_staging(store, policy.staging) if store.exists(policy.staging) else None


def _run_keys(store: TableStore, policy: Policy, run_id: str) -> DataFrame | None:
    staging = _staging(store, policy)
    return None if staging is None else staged_keys(run_rows(staging, run_id), policy.key)


def _keys_to_purge(store: TableStore, policy: Policy, run_id: str, parsed: str) -> DataFrame:
    """The keys that a verified run deletes; ``parsed`` is the folder with its parsed rows."""
    if not policy.unchanged_only:
        return store.spark.read.parquet(parsed).select("row_key").where("row_key is not null").distinct()
    source = _own_columns(policy, read_source(store, policy))
    return unchanged_only_keys(run_rows(_staging(store, policy), run_id), source, policy.key, source.schema).checkpoint()


def _own_columns(policy: Policy, source: DataFrame) -> DataFrame:
    return source.drop(policy.day_col) if policy.day_col else source


def _snapshots(policy: Policy, source: DataFrame, cutoff: Column) -> DataFrame:
    """``row_key, row`` of every valid expired key, to be staged by ``append_snapshots``."""
    rows = valid_expired_rows(source, policy.key, policy.time_col, cutoff, policy.day_col)
    return rows.select(F.col(policy.key).alias("row_key"), F.struct(*_own_columns(policy, source).columns).alias("row"))


def candidate_snapshots(store: TableStore, policy: Policy, cutoff: Column, run_id: str) -> DataFrame:
    """``row_key, row`` of valid expired keys that the run has not staged."""
    snaps = _snapshots(policy, read_source(store, policy), cutoff)
    have = _run_keys(store, policy, run_id)
    if have is not None:
        snaps = snaps.join(have, "row_key", "left_anti")
    return snaps


def _new_keys(store: TableStore, policy: Policy, run_id: str, top: int) -> DataFrame:
    staging = read_staging(store, policy.staging)
    fresh = run_rows(staging, run_id).where(F.col("stage_id") > F.lit(top))
    return staged_keys(fresh, policy.key)


def stage_expired(store: TableStore, policy: Policy, as_of, period: Period, run_id: str,
                  batch_size: int | None = None) -> DataFrame:
    """Stage valid expired keys the run lacks; returns the newly staged keys.

    With ``batch_size`` only the smallest candidate keys are taken.  The
    source is not changed; other runs' staging rows are never touched.
    """
    check_batch_size(batch_size)
    snaps = candidate_snapshots(store, policy, period.cutoff(as_of_column(as_of)), run_id)
    if batch_size is not None:
        snaps = snaps.orderBy("row_key").limit(batch_size)
    added, top = append_snapshots(store, policy.staging, snaps, run_id)
    if added == 0:
        return store.spark.createDataFrame([], "row_key bigint")
    return _new_keys(store, policy, run_id, top)


def drain_stage_batches(store: TableStore, policy: Policy, as_of, period: Period, run_id: str,
                        batch_size: int) -> DataFrame:
    """Stage in rounds of the ``batch_size`` smallest unstaged keys.

    All rounds are appended at once.  Stage ids follow the keys' order without
    gaps, so they tell a key's round.  Returns ``round, size, min_key, max_key``;
    the last round is the one that falls short, empty if need be.
    """
    check_batch_size(batch_size)
    snaps = candidate_snapshots(store, policy, period.cutoff(as_of_column(as_of)), run_id)
    added, top = append_snapshots(store, policy.staging, snaps, run_id)
    empty = store.spark.createDataFrame([(added // batch_size, 0, None, None)],
                                        "round int, size bigint, min_key bigint, max_key bigint")
    if added == 0:
        return empty
    fresh = run_rows(read_staging(store, policy.staging), run_id).where(F.col("stage_id") > F.lit(top))
    rounds = (fresh.select(floor_div(F.col("stage_id") - F.lit(top + 1), batch_size).cast("int").alias("round"),
                           payload_id("payload", policy.key).alias("row_key"))
              .groupBy("round").agg(F.count(F.lit(1)).alias("size"), F.min("row_key").alias("min_key"),
                                    F.max("row_key").alias("max_key")))
    return rounds if added % batch_size else rounds.unionByName(empty)


def finalize_run(store: TableStore, policy: Policy, run_id: str) -> DataFrame:
    """Delete every source row whose key the run staged; returns deleted keys.

    The returned keys are read from the version before the purge, which is
    immutable, so the result stays stable after the new version is written.
    """
    keys = staged_keys(run_rows(read_staging(store, policy.staging), run_id), policy.key)
    gone = purged_keys(read_source(store, policy), policy.key, keys)
    delete_keys(store, policy, keys)
    return gone


def delete_keys(store: TableStore, policy: Policy, keys: DataFrame) -> None:
    """Write the source without the rows that hold one of ``keys.row_key``.

    Of a source that is stored by day, only the days that hold such rows are replaced.
    """
    source = read_source(store, policy)
    rest = purge_rows(source, policy.key, keys).select(*source.columns)
    if not policy.day_col:
        store.write(policy.source, rest)
        return
    held = source.select(policy.day_col, F.col(policy.key).alias("row_key")).join(keys, "row_key", "left_semi")
    replace_days(store, policy, [r[0] for r in held.select(policy.day_col).distinct().collect()], rest)


def replace_days(store: TableStore, policy: Policy, days: list, rows: DataFrame) -> None:
    """Write the rows of some days anew; the source's other days stay as they are."""
    if days:
        touched = rows.where(in_days(policy.day_col, days)).hint("rebalance", policy.day_col)
        store.replace_partitions(policy.source, policy.day_col, days, touched)


def in_days(day_col: str, days: list) -> Column:
    """Whether a row is of one of ``days``, None being the rows without a day."""
    known = F.col(day_col).isin([d for d in days if d is not None])
    return known | F.col(day_col).isNull() if None in days else known


def move_expired(store: TableStore, policy: Policy, as_of, period: Period, run_id: str,
                 batch_size: int = 10_000) -> DataFrame:
    """Legacy one-step move: stage the smallest valid expired keys, then
    delete them from the source.  Staging is written first, and a retry stages
    only keys that the run lacks."""
    check_batch_size(batch_size)
    snaps = _snapshots(policy, read_source(store, policy), period.cutoff(as_of_column(as_of)))
    batch = snaps.orderBy("row_key").limit(batch_size)
    have = _run_keys(store, policy, run_id)  # staged by an attempt that stopped before its purge
    append_snapshots(store, policy.staging, batch if have is None else batch.join(
        have, "row_key", "left_anti"), run_id)
    keys = batch.select("row_key").checkpoint()
    delete_keys(store, policy, keys)
    return keys


def _result(spark: SparkSession, policy: Policy, run_id: str, ok: bool, staged, moved,
            skipped, cutoff: Column, period: Period | None, name: str | None, error: str | None) -> DataFrame:
    row = spark.createDataFrame(
        [(policy.name, run_id, ok, staged, moved, skipped, period and period.months,
          period and period.days, name, error)],
        "table_name string, run_id string, ok boolean, staged bigint, moved bigint, "
        "skipped boolean, cutoff_months int, cutoff_days int, archive_name string, error string")
    return row.withColumn("cutoff", cutoff).select(*TABLE_RESULT.fieldNames())


def _name(spark: SparkSession, policy: Policy, cutoff: Column, as_of: Column, run_id: str) -> str:
    return spark.range(1).select(
        archive_name_expr(F.lit(policy.name), cutoff, as_of, F.lit(run_id))).first()[0]


def export_verified(spark: SparkSession, staging_run: DataFrame, run_id: str, dest: str,
                     records: int, policy: Policy, header: list[str] | None = None) -> None:
    """Make sure that ``dest`` holds the run's verified archive, or fail.

    ``staging_run`` has the run's staging rows, or its ``parsed_rows`` with their ``header``.

    An archive is written and verified under a name of its own and only then
    renamed, so ``dest`` never holds one that did not verify.  What else is
    found there is kept beside it.
    """
    header = run_header(staging_run) if header is None else header
    if path_exists(spark, dest) and reconcile(spark, staging_run, run_id, dest, header, policy.tell_null).first()["ok"]:
        return
    attempt = f"{dest}.attempt-{uuid.uuid4().hex[:12]}"
    write_archive(staging_run, attempt, records, ignores_case=policy.ignores_case, header=header, key=policy.key,
                  tell_null=policy.tell_null)
    c = reconcile(spark, staging_run, run_id, attempt, header, policy.tell_null).first()
    if not c["ok"]:
        raise RuntimeError(f"archive does not match staging (missing {c['missing']}, extra {c['extra']})")
    if path_exists(spark, dest):
        rename_folder(spark, dest, f"{attempt}.replaced")
    rename_folder(spark, attempt, dest)


@dataclass
class Outcome:
    """What one policy's run has reached; ``error`` is set once a step failed."""
    policy: Policy
    run_id: str
    as_of: Column
    period: Period | None
    staged: int | None = None
    moved: int | None = None
    skipped: bool | None = None
    name: str | None = None
    error: str | None = None
    exported: bool = False
    parsed: str | None = None  # a folder for the run's parsed rows, until its keys are purged

    def fail(self, error: Exception) -> None:
        self.error = f"{type(error).__name__}: {error}"

    @property
    def cutoff(self) -> Column:
        return self.period.cutoff(self.as_of) if self.period else F.lit(None).cast("timestamp")

    def result(self, spark: SparkSession) -> DataFrame:
        return _result(spark, self.policy, self.run_id, self.error is None, self.staged, self.moved,
                       self.skipped, self.cutoff, self.period, self.name, self.error)


def export_policy(store: TableStore, policy: Policy, as_of, period: Period, run_id: str,
                  batch_size: int | None = None) -> Outcome:
    """Stage, export and verify one policy's expired rows; the source stays as it is."""
    spark = store.spark
    asof = as_of_column(as_of)
    out = Outcome(policy, run_id, asof, period)
    try:
        if not policy.destination:
            raise ValueError(f"{policy.name}: no destination configured")
        if not store.exists(policy.source):
            raise ValueError(f"{policy.name}: source table {policy.source!r} does not exist")
        check_batch_size(batch_size)
        if batch_size is None:
            stage_expired(store, policy, asof, period, run_id)
        else:
            drain_stage_batches(store, policy, asof, period, run_id, batch_size)
        staging = _staging(store, policy)
        records, out.staged = 0, 0
        if staging is not None:
            run = run_rows(staging, run_id)
            header = run_header(run)
            out.parsed = store.own.new(f"{store.root}/_parsed-{uuid.uuid4().hex[:12]}")
            parsed_rows(run, header, policy.key).write.parquet(out.parsed)
            run = spark.read.parquet(out.parsed)
            c = run.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("row_key").alias("k"),
                        F.count(F.when(F.col("keyed"), 1)).alias("keyed")).first()
            records, out.staged = int(c["r"]), int(c["k"])
            if c["keyed"] < records:
                raise ValueError(f"{records - c['keyed']} staged snapshots have no member {policy.key!r}")
        out.skipped = records == 0
        if out.skipped:
            out.moved = 0
        else:
            out.name = _name(spark, policy, period.cutoff(asof), asof, run_id)
            export_verified(spark, run, run_id, f"{policy.destination.rstrip('/')}/{out.name}", records, policy, header)
            out.exported = True
    except Exception as e:  # the outcome is recorded, the caller decides
        out.fail(e)
    return out


def purge_exported(store: TableStore, outcomes: list[Outcome]) -> None:
    """Delete the verified runs' keys, rewriting each source once for each of its key columns.

    All runs count against the same version of the source, so the order of the
    policies makes no difference.  A run whose keys can't be read fails alone.
    """
    purges: dict[tuple, list[tuple[Outcome, DataFrame]]] = {}
    for o in outcomes:
        if o.error is None and not o.skipped:
            try:
                keys = _keys_to_purge(store, o.policy, o.run_id, o.parsed)
                o.moved = purged_keys(read_source(store, o.policy), o.policy.key, keys).count()
                purges.setdefault((o.policy.source, o.policy.key), []).append((o, keys))
            except Exception as e:
                o.fail(e)
    for runs in purges.values():
        try:
            delete_keys(store, runs[0][0].policy, reduce(DataFrame.union, [keys for _, keys in runs]))
        except Exception as e:
            for o, _ in runs:
                o.moved = None
                o.fail(e)
            continue
        for o, _ in runs:
            try:
                clear_staging(store, o.policy.staging, o.run_id)
            except Exception as e:
                o.fail(e)
    for o in outcomes:
        if o.parsed:
            store.own.remove(o.parsed)


def archive_table(store: TableStore, policy: Policy, as_of, period: Period, run_id: str,
                  log_table: str | None = None, batch_size: int | None = None) -> DataFrame:
    """Archive one table (see the module docstring); returns its result row.

    ``staged`` counts the distinct keys the run holds in staging, ``moved``
    the keys deleted now.  Any failure gives ``ok = false`` with the error,
    and nothing is deleted unless the archive verified.
    """
    out = export_policy(store, policy, as_of, period, run_id, batch_size)
    purge_exported(store, [out])
    result = out.result(store.spark)
    if log_table:
        store.append(log_table, result)
    return result
