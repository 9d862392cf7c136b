"""Jobs over a folder of small tables, against results worked out by hand (all values are made up)."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import history, sources, staging
from tidemark.jobs.common import SCHEMAS, new_run_id, read
from tidemark.operators.run_results import (archive_names, duplicate_archives, flatten_run_results, ok_run_ids, run_history_by_table,
                                            run_report, settings_audit)
from tidemark.plans.archive import Period, Policy, archive_table
from tidemark.plans.checks import validate_policies
from tidemark.plans.schedule import scheduled_archive_run
from tidemark.sources.schemas import RUN_RESULTS
from tidemark.sources.staging import staged_page
from tidemark.sources.tables import TableStore
from tidemark.streaming.monitors import track_failures


def _at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


OLD, NEW = _at("2020-01-05"), _at("2026-01-05")


def _payment(key, created=OLD, note="as staged", fee=None):
    return {"id": key, "created_at": created, "note": note, "fee": fee, "ingested_at": created}


def _staged(stage_id, run_id, key, note="as staged"):
    return {"stage_id": stage_id, "run_id": run_id, "staged_at": NEW, "payload": f'{{"id":{key},"note":"{note}","x":1.50}}'}


def _result(table, run_id, ok=True, moved=0, skipped=False, cutoff="2024-07-01T17:30:00.000Z"):
    return {"table": table, "run_id": run_id, "ok": ok, "moved": moved, "skipped": skipped, "cutoff": cutoff}


def _document(name, invoked, results):
    return {"invocation_id": name, "deployment": "main", "invoked_at": _at(invoked), "executed": results is not None,
            "results": results}


TABLES = {
    # 3 is repeated, 4 has two versions, and 0.0 equals -0.0 in 6
    "payment_txns": [_payment(1), _payment(2, note="changed since"), _payment(3), _payment(3), _payment(4),
                     _payment(4, note="other"), _payment(5, NEW), _payment(6, fee=0.0), _payment(6, fee=-0.0),
                     _payment(None), _payment(9, None)],
    "charge_requests": [],
    "txn_staging": [_staged(1, "stopped", 1), _staged(2, "stopped", 2), _staged(3, "stopped", 7),
                    _staged(4, "purged", 8), _staged(5, "finished", 5)],
    "charge_staging": [],
    "run_results": [_document("first", "2025-01-01", [_result("Transactions", "finished", moved=5)])] * 2 + [
        _document("second", "2025-02-01", [_result("Transactions", "stopped", ok=False),
                                           _result("ChargeRequests", None, skipped=True)]),
        _document("gated", "2025-02-02", None)],
    "retention_policies": [{"policy_name": "payments", "source_table": "payment_txns", "key_column": "id",
                            "time_column": "created_at", "staging_table": "txn_staging", "destination": "payments"}],
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-tables-", dir="/tmp")
    for name, rows in TABLES.items():
        full = [{f: r.get(f) for f in SCHEMAS[name].fieldNames()} for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _ids(df):
    return sorted(r["id"] or 0 for r in df.select("id").collect())


def test_invalid_keys_are_quarantined(spark, tables):
    found = sources.validate_source_keys(spark, tables)
    assert _rows(found, "table_name", "row_key", "reason", "rows", "versions") == [
        ("payment_txns", 4, "conflicting_key", 2, 2), ("payment_txns", None, "null_key", 1, 1)]


def test_dry_run_counts(spark, tables):
    row = sources.retention_dry_run(spark, tables).drop("policy_name", "cutoff").first().asDict()
    assert row == {"rows": 11, "expired": 9, "retained": 2, "null_time": 1, "invalid_rows": 3, "archivable_keys": 4}


def test_staging_is_recovered_and_cleared_by_run(spark, tables):
    found = staging.recover_orphaned_runs(spark, tables)
    assert _rows(found, "staging_table", "run_id", "rows", "keys", "in_source", "action") == [
        ("txn_staging", "purged", 1, 1, 0, "clear"), ("txn_staging", "stopped", 3, 3, 2, "resume")]
    assert _rows(staging.clear_finished_staging(spark, tables), "stage_id") == [(1,), (2,), (3,)]
    assert _rows(staging.clear_staging(spark, tables), "stage_id") == [(4,), (5,)]
    inventory = staging.staging_run_inventory(spark, tables)
    assert _rows(inventory, "run_id", "repeats", "min_key", "max_key", "logged_ok") == [
        ("finished", 0, 5, 5, True), ("purged", 0, 8, 8, False), ("stopped", 0, 1, 7, False)]


def test_reports_of_result_documents(spark, tables):
    assert _rows(history.run_report(spark, tables), "invocation_id", "status", "total_moved", "failed_tables",
                 "skipped_tables") == [("first", "success", 5, [], []),
                                       ("second", "failure", 0, ["Transactions"], ["ChargeRequests"])]
    assert _rows(history.run_status(spark, tables), "invocation_id", "executed", "ok", "failed") == [
        ("first", True, True, 0), ("gated", False, None, 0), ("second", True, False, 1)]
    assert _rows(history.upsert_run_log(spark, tables), "table_name", "invocation_id", "ok") == [
        ("ChargeRequests", "second", True), ("Transactions", "second", False)]
    assert history.write_run_log(spark, tables).count() == 3


def test_a_scheduled_run_is_reported_like_any_other(spark, tables, scratch):
    store = TableStore(spark, scratch, {"payment_txns": f"{tables}/payment_txns.parquet"})
    policies = TABLES["retention_policies"] + [dict(TABLES["retention_policies"][0], policy_name="lost", destination=None)]

    def run(name, as_of, **settings):
        return scheduled_archive_run(store, policies, name, as_of, destination_root=f"{scratch}/archives",
                                     results_table="run_results", deployment="main", **settings).first()

    assert run("quiet", "2025-06-15T00:00:00Z")["executed"] is False
    row = run("daily", "2025-06-30T17:35:00Z", days_setting="90")
    assert (row["executed"], row["tables"], row["failed"], row["ok"], row["cutoff_days"]) == (True, 2, 1, False, 90)
    documents = store.read("run_results", RUN_RESULTS)
    report = run_report(documents).first()
    assert (report["invocation_id"], report["status"], report["total_moved"], report["failed_tables"]) == (
        "daily", "failure", 4, ["lost"])
    element = documents.where("executed").select(F.explode("results").alias("r")).select("r.*").where("ok").first()
    assert element["file_url"].startswith(f"{scratch}/archives/payments/") and element["cutoff"] == report["cutoff"]
    assert report["cutoff"].endswith(":00.000Z") and ok_run_ids(documents).count() == 1
    assert documents.where("not executed").first()["reason"] == "not-first-day-yangon"


def test_rows_changed_after_staging_can_stay(spark, scratch, tables):
    store = TableStore(spark, scratch, {n: f"{tables}/{n}.parquet" for n in ("payment_txns", "txn_staging")})
    policy = Policy("payments", "payment_txns", "id", "created_at", "txn_staging", f"{scratch}/archives", unchanged_only=True)
    row = archive_table(store, policy, "2025-06-30T17:35:00Z", Period(), "stopped").first()
    assert (row["ok"], row["staged"], row["moved"]) == (True, 5, 3), row["error"]
    assert _ids(store.read("payment_txns")) == [0, 2, 4, 4, 5, 9]


def test_overdue_rows_and_distinct_keys(spark, tables):
    assert _rows(history.retention_compliance(spark, tables), "table_name", "overdue", "late", "other") == [
        ("ChargeRequests", 0, 0, 0), ("Transactions", 9, 0, 9)]
    assert _rows(staging.approx_distinct_staged_keys(spark, tables), "run_id", "rows", "keys") == [
        ("finished", 1, 1), ("purged", 1, 1), ("stopped", 3, 3)]


def test_source_rows_come_back_unchanged(spark, tables):
    rows = sources.scan_source(spark, tables)
    assert rows.schema == SCHEMAS["payment_txns"] and _ids(rows) == [0, 1, 2, 3, 3, 4, 4, 5, 6, 6, 9]
    assert _ids(sources.select_expired(spark, tables)) == [0, 1, 2, 3, 3, 4, 4, 6, 6]
    assert _ids(sources.rows_for_keys(spark, tables)) == [1, 2, 3, 3, 6, 6]
    snapshots = sources.snapshot_rows(spark, tables)
    assert _rows(snapshots.where("row_key = 2"), "run_id") == [(new_run_id("snapshot_rows"),)]
    found = json.loads(snapshots.where("row_key = 2").first()["payload"])
    assert set(found) == set(SCHEMAS["payment_txns"].fieldNames()) and (found["id"], found["note"], found["fee"]) == (2, "changed since", None)
    assert dt.datetime.fromisoformat(found["created_at"]) == OLD and snapshots.count() == 9


def test_one_staged_run(spark, tables):
    expected = [(i, json.loads(r["payload"])) for i, r in enumerate(TABLES["txn_staging"], 1) if r["run_id"] == "stopped"]
    for page in (staging.read_staged_run(spark, tables), staging.staged_page(spark, tables)):
        assert [(r["stage_id"], json.loads(r["payload"])) for r in page.collect()] == expected
    rows = read(spark, tables, "txn_staging")
    assert [r["stage_id"] for r in staged_page(rows, "stopped", 1, 2).collect()] == [3]
    assert _rows(staging.run_summary(spark, tables), "table_name", "run_id", "staged", "staged_keys", "moved", "skipped") == [
        ("payment_txns", "finished", 1, 1, 1, False), ("payment_txns", "purged", 1, 1, 0, False), ("payment_txns", "stopped", 3, 3, 2, False)]
    drift = {r["key"]: (r["payloads"], r["share"], r["runs"]) for r in staging.payload_schema_drift(spark, tables).collect()}
    assert drift == {k: (5, 1.0, 3) for k in ("id", "note", "x")}


def test_expired_rows_by_month_and_age(spark, tables):
    assert _rows(sources.expired_by_month(spark, tables), "table_name", "month", "rows", "keys") == [("payment_txns", "2020-01", 9, 5)]
    ages = sources.approx_age_quantiles(spark, tables).where("age_days is not null").collect()
    exact = (dt.datetime(2025, 6, 30, 17, 35, tzinfo=dt.timezone.utc) - OLD).total_seconds() / 86400
    assert [(r["table_name"], r["q"]) for r in ages] == [("payment_txns", q) for q in (0.5, 0.9, 0.99)]
    assert all(r["age_days"] == pytest.approx(exact) for r in ages)


def test_policies_are_validated(spark):
    rows = [("a", None, None, "x"), ("b", "2.9", 0, "x"), ("c", "abc", 5, ""), ("d", "0.5", 1, None), ("e", " 7 ", 1, " ")]
    policies = spark.createDataFrame(rows, "policy_name string, months_setting string, batch_size int, destination string")
    assert _rows(validate_policies(policies), *"policy_name months batch_size destination_ok batch_ok valid".split()) == [
        ("a", 6, 10_000, True, True, True), ("b", 2, 0, True, False, False), ("c", 6, 5, False, True, False),
        ("d", 6, 1, False, True, False), ("e", 7, 1, True, True, True)]


@pytest.fixture(scope="module")
def documents(spark):
    """Invocations with repeated archives, misreported periods and failures."""
    def result(ok, moved=None, cutoff=None, url=None, run_id=None, skipped=False, error=None):
        return {"table": "T", "ok": ok, "moved": moved, "cutoff": cutoff, "file_url": url, "run_id": run_id, "skipped": skipped,
                "error": error, "folder_url": None, "staged": None}

    may = "2025-05-01T17:30:00.000Z"
    docs = [
        dict(_document("1", "2025-10-31T17:35", [result(True, 3, url="b", run_id="r1"), result(True, None, url="a")]), cutoff=may, cutoff_months=6.0),
        dict(_document("2", "2025-11-01", [result(True, 4, may, "a"), result(None, 9, may, "c", error="lost")]), cutoff=may, cutoff_days=3.0),
        dict(_document("3", "2025-11-02", [result(True, 0, may, skipped=True), result(False, error="full")]), days_setting="x", cutoff_days=3.0)]
    return spark.createDataFrame([{f: d.get(f) for f in RUN_RESULTS.fieldNames()} for d in docs + docs[:1]], RUN_RESULTS)


def test_histories_of_result_documents(spark, documents):
    may = dt.datetime(2025, 5, 1, 17, 30)
    assert _rows(archive_names(documents), "invocation_id", "run_id", "archive_name") == [
        ("1", "r1", "T_archive_until_2025-05_1761932100000_r1.csv")]
    assert _rows(duplicate_archives(documents), "deployment", "table_name", "cutoff", "archives", "paths", "moved") == [
        ("main", "T", may, 3, ["a", "b"], 7)]
    row = run_history_by_table(documents).first()
    assert tuple(row) == ("main", "T", 6, 4, 2, 1, 7, may, dt.datetime(2025, 11, 2))
    assert _rows(flatten_run_results(documents), "invocation_id", "position", "ok", "moved", "cutoff", "archive_path", "error") == [
        ("1", 0, True, 3, may, "b", None), ("1", 1, True, None, may, "a", None), ("2", 0, True, 4, may, "a", None),
        ("2", 1, None, 9, may, "c", "lost"), ("3", 0, True, 0, may, None, None), ("3", 1, False, None, None, None, "full")]
    assert _rows(settings_audit(documents), "invocation_id", "mode", "period", "mismatch") == [
        ("1", "months", 6, False), ("2", "months", 6, True), ("3", "days", 3, True)]


def test_failures_are_told_once(spark, documents, scratch):
    for _ in range(2):  # the same documents arrive again, and the stream starts anew
        documents.write.mode("append").parquet(f"{scratch}/in")
        track_failures(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert _rows(spark.read.parquet(f"{scratch}/out"), "invocation_id", "deployment", "table_name", "error") == [
        ("2", "main", "T", "lost"), ("3", "main", "T", "full")]
