"""Runs that fail, are retried or share a source (all values made up)."""

import pytest
from pyspark.sql import functions as F
from tidemark.operators.estimates import approx_expired_count
from tidemark.operators.payloads import run_rows
from tidemark.plans.archive import Period, Policy, archive_table, move_expired, stage_expired
from tidemark.plans.schedule import archive_tables
from tidemark.sources.staging import read_staging
from tidemark.sources.tables import TableStore

AS_OF = "2025-09-30T17:35:00Z"


def _store(spark, folder):
    store = TableStore(spark, folder)
    store.write("src", spark.createDataFrame(
        [(i, f"20{20 + i}-01-01", f"{i}.50") for i in range(1, 10)], "id bigint, at string, amount string").select(
        "id", F.to_timestamp("at").alias("created_at"), F.col("amount").cast("decimal(20,2)").alias("amount")))
    return store


def test_policies_do_not_depend_on_each_other(spark, scratch):
    policies = [dict(policy_name=n, source_table="src", key_column="id", time_column="created_at",
                     staging_table=f"staging_{n}", destination=n, months_setting=m)
                for n, m in (("a", None), ("b", "40"), ("c", "3000000000"))]
    got = []
    for order in (policies, policies[::-1]):
        folder = f"{scratch}/{order[0]['policy_name']}"
        store = _store(spark, folder)
        result = archive_tables(store, order, "inv", AS_OF, destination_root=f"{folder}/out")
        got.append(sorted((r["table_name"], r["ok"], r["moved"]) for r in result.collect()))
        assert sorted(r["id"] for r in store.read("src").collect()) == [6, 7, 8, 9]
        assert len(store.versions("src")) == 2
    assert got[0] == got[1] == [("a", True, 5), ("b", True, 2), ("c", False, None)]
    assert archive_tables(store, [], "inv", AS_OF).count() == 0


def test_a_missing_key_column_fails(spark, scratch):
    store = _store(spark, scratch)
    schema = store.read("src").withColumn("key", F.lit(1).cast("bigint")).schema
    row = archive_table(store, Policy("src", "src", "key", "created_at", "st", scratch, schema), AS_OF, Period(), "r").first()
    assert not row["ok"] and "missing" in row["error"]


def test_a_repeated_move_stages_no_key_twice(spark, scratch):
    store = _store(spark, scratch)
    policy = Policy("src", "src", "id", "created_at", "staging", None)
    stage_expired(store, policy, AS_OF, Period(), "run", batch_size=2)  # the first attempt stopped here
    assert sorted(r["row_key"] for r in move_expired(store, policy, AS_OF, Period(), "run", 3).collect()) == [1, 2, 3]
    assert read_staging(store, "staging").count() == 3 and store.read("src").count() == 6


def test_a_copied_staging_table_has_few_files(spark, scratch):
    rows = spark.range(0, 400, 1, 8).selectExpr("id stage_id", "concat('run-', id % 5) run_id", "concat('{\"id\": ', id, '}') payload",
                                                "timestamp'2024-01-01' staged_at")
    rows.write.parquet(f"{scratch}/base")
    store = TableStore(spark, f"{scratch}/store", {"staging": f"{scratch}/base"})
    store.append("staging", rows.where("stage_id = 0").selectExpr("1000L stage_id", "'new' run_id", "payload", "staged_at"), ["run_id"])
    files = store.read("staging").select(F.input_file_name().alias("f"), "run_id").distinct().groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in files} == {"new": 1} | {f"run-{i}": 1 for i in range(5)}
    assert store.read("staging").count() == 401
