"""Sources stored by day, key columns with any name, and partition-wise versions (all values made up)."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import iso_instant
from tidemark.plans.archive import Period, Policy, archive_table, move_expired, read_source, stage_expired
from tidemark.plans.partitions import plan_purges, purge_days, store_by_day
from tidemark.operators.selection import select_expired
from tidemark.sources.staging import PARTITION_BY, clear_staging, read_staging
from tidemark.sources.tables import TableStore

AS_OF = "2025-09-30T17:35:00Z"


def _orders(spark):
    """Old orders 1 and 2, new ones 11 and 12, beside a column `id` in which the old ones hold 11 and 12."""
    rows = [(1, 11, "2020-01-01T10:00:00Z"), (2, 12, "2020-01-01T23:59:59Z"), (3, 5, "2020-01-02T00:00:00Z"), (3, 5, "2020-01-02T00:00:00Z"),
            (11, 1, "2026-01-01T00:00:00Z"), (12, 2, "2026-01-01T00:00:00Z"), (None, 7, "2020-01-01T00:00:00Z"), (13, 1, None)]
    return spark.createDataFrame(rows, "order_id bigint, id bigint, at string").select("order_id", "id", iso_instant(F.col("at")).alias("at"))


def _store(spark, folder, **settings):
    store = TableStore(spark, folder)
    store.write("orders", _orders(spark))
    return store, Policy("orders", "orders", "order_id", "at", "staging", f"{folder}/archives", **settings)


def _keys(store):
    return sorted(r["order_id"] or 0 for r in store.read("orders").collect())


def _files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


@pytest.mark.parametrize("day_col", [None, "day"])
def test_runs_go_by_the_policys_key(spark, scratch, day_col):
    store, policy = _store(spark, scratch, day_col=day_col)
    if day_col:
        store_by_day(store, policy)
    row = archive_table(store, policy, AS_OF, Period(), "run").first()
    assert (row["ok"], row["staged"], row["moved"]) == (True, 3, 3), row["error"]
    assert _keys(store) == [0, 11, 12, 13]
    header, *records = open(glob.glob(f"{scratch}/archives/*/part-*")[0]).read().splitlines()
    assert header == "at,id,order_id" and [r.split(",")[2] for r in records] == ["1", "2", "3"]
    again, policy = _store(spark, f"{scratch}/moves")
    stage_expired(again, policy, AS_OF, Period(), "run", batch_size=1)
    assert sorted(r["row_key"] for r in move_expired(again, policy, AS_OF, Period(), "run", 2).collect()) == [1, 2]
    assert _keys(again) == [0, 3, 3, 11, 12, 13]


def test_snapshots_without_the_key_stop_a_run(spark, scratch):
    store, policy = _store(spark, scratch)
    store.append("staging", spark.createDataFrame([(1, "run", '{"id": 11}', dt.datetime(2025, 1, 1))],
                                                  "stage_id bigint, run_id string, payload string, staged_at timestamp"), PARTITION_BY)
    row = archive_table(store, policy, AS_OF, Period(), "run").first()
    assert not row["ok"] and "order_id" in row["error"] and len(_keys(store)) == 8


def test_only_days_with_staged_keys_are_rewritten(spark, scratch):
    store, policy = _store(spark, scratch, day_col="day")
    store_by_day(store, policy)
    store.remove_superseded("orders")
    stage_expired(store, policy, AS_OF, Period(), "run")
    stage_expired(store, policy, AS_OF, Period(), "other", batch_size=1)
    before = _files(f"{scratch}/orders")
    result = {tuple(r)[1:] for r in purge_days(store, policy, "run").collect()}
    first, second, new = (dt.date(*d) for d in ((2020, 1, 1), (2020, 1, 2), (2026, 1, 1)))
    assert result == {(None, 1, 0, 1, False), (first, 3, 2, 1, True), (second, 2, 2, 0, True), (new, 2, 0, 2, False)}
    after = _files(f"{scratch}/orders")
    kept = {f for f in before if "day=2026" in f or "HIVE_DEFAULT" in f}
    assert kept and kept == set(before) & set(after) and all(before[f] == after[f] for f in kept)
    assert sorted(r[0] or 0 for f in after for r in spark.read.parquet(f).select("order_id").collect()) == [0, 11, 12, 13]
    assert {r["rows_deleted"] for r in purge_days(store, policy, "run").collect()} == {0} and _files(f"{scratch}/orders") == after


def test_old_days_alone_are_read_for_expired_rows(spark, scratch):
    store, policy = _store(spark, scratch, day_col="day")
    store_by_day(store, policy)
    old = select_expired(read_source(store, policy), "at", F.lit("2020-01-01 23:59:59").cast("timestamp"), "day")
    assert sorted(r["order_id"] or 0 for r in old.collect()) == [0, 1]
    plan = old._jdf.queryExecution().executedPlan().toString()
    assert "(day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_plans_count_each_run_alone(spark):
    source = _orders(spark).withColumn("day", F.to_date("at"))
    keys = spark.createDataFrame([("a", 1), ("a", 3), ("a", 99), ("a", None), ("b", 3), ("b", 3), ("b", 13), ("c", 98)], "run_id string, row_key bigint")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in plan_purges(source, "order_id", "day", keys).collect()}
    assert found == {("a", dt.date(2020, 1, 1)): (1, 1, 2), ("a", dt.date(2020, 1, 2)): (1, 2, 0), ("b", dt.date(2020, 1, 2)): (1, 2, 0),
                     ("b", None): (1, 1, 0)}


def test_versions_share_their_partitions(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(["a:b/%", "a:b/%", "c", "d"])], "stage_id bigint, run_id string").select(
        "stage_id", "run_id", F.lit("{}").alias("payload"), F.lit("2025-01-01").cast("timestamp").alias("staged_at"))
    store.write("st", rows.where("run_id != 'd'"), PARTITION_BY)
    store.append("st", rows.where("run_id = 'd'"), PARTITION_BY)
    before = _files(scratch)
    clear_staging(store, "st", "a:b/%")
    assert _files(scratch) == before and sorted(r["stage_id"] for r in read_staging(store, "st").collect()) == [2, 3]
    assert TableStore(spark, scratch).remove_superseded("st") != [] and _files(scratch) == before  # another run's files
    assert store.remove_superseded("st") == [] and len(_files(scratch)) == len(before) - len([f for f in before if "run_id=a" in f])
    for run in ("c", "unknown", "d"):
        clear_staging(store, "st", run)
    assert read_staging(store, "st").count() == 0
    os.makedirs(f"{scratch}/st/_version=000099")  # a write that failed
    store.append("st", rows.where("run_id = 'c'"), PARTITION_BY)
    assert [r["stage_id"] for r in read_staging(store, "st").collect()] == [2]
