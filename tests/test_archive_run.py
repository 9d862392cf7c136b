"""End-to-end archive runs on small tables built here (all values made up)."""
import os

from pyspark.sql import functions as F

from tidemark.functions.cutoffs import iso_instant
from tidemark.operators import payloads as pl
from tidemark.plans.archive import Period, Policy, archive_table, finalize_run, stage_expired
from tidemark.sources.staging import PARTITION_BY, read_staging
from tidemark.sources.tables import TableStore

AS_OF = "2025-09-30T17:35:00Z"  # cutoff 2025-04-01 17:30 UTC at 6 months
NOTES = ["plain", "a,b", 'say "hi"', "line\nbreak", "cr\ronly", "  spaced  ", "日本語 ✓", "", None]


def _source(spark):
    rows = []
    for i in range(1, 31):
        t = "2020-01-%02dT00:00:00Z" % (i % 28 + 1) if i <= 20 else "2026-01-01T00:00:00Z"
        rows.append((i, t, NOTES[i % len(NOTES)], f"{i}.50"))
    rows.append((3, "2020-01-04T00:00:00Z", NOTES[3], "3.50"))       # exact repeat of id 3
    rows.append((4, "2020-01-05T00:00:00Z", "changed", "4.50"))       # conflicting version of id 4
    rows.append((None, "2020-01-01T00:00:00Z", "null key", "0.00"))
    df = spark.createDataFrame(rows, "id bigint, created_at string, note string, amount string")
    return df.select("id", iso_instant(F.col("created_at")).alias("created_at"), "note",
                     F.col("amount").cast("decimal(20,2)").alias("amount"))


def _store(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("src", _source(spark))
    return store


def _policy(dest):
    return Policy("src", "src", "id", "created_at", "src_staging", dest)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_payload_is_parsed_once_for_all_names_of_its_header(spark):
    staging = spark.createDataFrame([(1, "r", '{"id": 1, "b": 1.50}')], "stage_id bigint, run_id string, payload string")
    rows = pl.cell_values(staging)
    assert rows.first()["values"] == ["1.50", "1"]
    for_each_name = _plan(rows).split("transform(header")[1].split("AS values")[0]
    assert "parsejson" not in for_each_name.lower().replace("_", "")


def test_archive_table_moves_only_verified_valid_keys(spark, scratch):
    store = _store(spark, scratch)
    before = store.read("src")
    res = archive_table(store, _policy(f"{scratch}/archives"), AS_OF, Period(), "run-2",
                        log_table="log").first()
    assert res["ok"] and res["staged"] == 19 and res["moved"] == 19 and res["skipped"] is False
    after = store.read("src")
    # archived and retained rows are disjoint and together equal the source
    gone = before.exceptAll(after)
    assert sorted({r["id"] for r in gone.collect()}) == sorted(set(range(1, 21)) - {4})
    assert after.where(F.col("id") == 4).count() == 2 and after.where(F.col("id").isNull()).count() == 1
    assert read_staging(store, "src_staging").where(F.col("run_id") == "run-2").count() == 0
    assert store.read("log").count() == 1
    again = archive_table(store, _policy(f"{scratch}/archives"), AS_OF, Period(), "run-3").first()
    assert again["ok"] and again["skipped"] and again["moved"] == 0 and again["archive_name"] is None


def test_failed_export_deletes_nothing(spark, scratch):
    store = _store(spark, scratch)
    res = archive_table(store, _policy(""), AS_OF, Period(), "run-4").first()
    assert res["ok"] is False and "destination" in res["error"]
    assert store.read("src").count() == 33


def test_stage_retry_adds_nothing_and_finalize_twice_equals_once(spark, scratch):
    store = _store(spark, scratch)
    p = _policy(f"{scratch}/archives")
    first = stage_expired(store, p, AS_OF, Period(), "run-5", batch_size=7)
    assert sorted(r["row_key"] for r in first.collect()) == [1, 2, 3, 5, 6, 7, 8]
    rest = stage_expired(store, p, AS_OF, Period(), "run-5")
    assert rest.count() == 12
    assert stage_expired(store, p, AS_OF, Period(), "run-5").count() == 0
    # another run stages the same keys again and is left alone by this run's purge
    assert stage_expired(store, p, AS_OF, Period(), "other").count() == 19
    assert finalize_run(store, p, "run-5").count() == 19
    assert finalize_run(store, p, "run-5").count() == 0
    staging = read_staging(store, "src_staging")
    assert staging.where(F.col("run_id") == "other").count() == 19
    assert staging.select("stage_id").distinct().count() == staging.count()
    assert PARTITION_BY == ["run_id"]
