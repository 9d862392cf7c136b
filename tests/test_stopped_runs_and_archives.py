"""Stopped runs, archives read together, erased accounts and undone runs (all values are made up)."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from tidemark.jobs.common import SCHEMAS, policy
from tidemark.plans.archives import export_runs, newest_runs
from tidemark.plans.consolidation import consolidate_archives
from tidemark.sources.tables import TableStore

OLD = dt.datetime(2020, 1, 5, 1, 2, 3, 456789, dt.timezone.utc)


def _payment(key, note="n", **values):
    return {"id": key, "created_at": OLD, "account_id": 7, "note": note, "ingested_at": OLD} | values


def _staged(stage_id, run_id, **payload):
    return {"stage_id": stage_id, "run_id": run_id, "staged_at": OLD, "payload": json.dumps(payload, ensure_ascii=False)}


ODD_TEXTS = [None, "", "\\N", '""', " a\r\nb\rc\n", 'say "hi", 日本語 \\', "null", "\u0000x"]
TABLES = {
    "payment_txns": [_payment(2), _payment(2, "two versions"), _payment(3, "new note"), _payment(4), _payment(4), _payment(5), _payment(6),
                     _payment(None), *[_payment(20 + i, t, tags=tags, device=device, fee=fee) for i, (t, tags, device, fee) in enumerate(zip(
                         ODD_TEXTS, [None, [], [None, ""], ["a,b"]] * 2, [None, (None, None), ("", None), ("x", "1")] * 2,
                         [None, 0.1, 1e300, -5.0] * 2))]],
    "charge_requests": [{"id": 1, "account_id": 8, "callback": '{"b": 1.0, "a": [1, 2]}'}, {"id": 2, "account_id": 9, "callback": "{}"}],
    "txn_staging": [_staged(1, "stopped", id=1, note="n", account_id=7), _staged(2, "stopped", id=2, note="n"), _staged(3, "stopped", id=3, note="n"),
                    _staged(4, "stopped", id=4, note="n"), _staged(5, "stopped", id=5, note="before"), _staged(6, "later", id=5, Note="old name", note="n", x=1),
                    _staged(7, "later", id=None, note="no key"), _staged(8, "finished", id=6, note="n", account_id=12345678901234567),
                    _staged(9, "later", id=8, Note=" Old\rname "), _staged(10, "later", id=8, Note=" Old\rname ", fee=2.50)],
    "charge_staging": [_staged(1, "charges", id=1, callback={"a": [1, 2], "b": 1}), _staged(2, "charges", id=2, callback={"c": 1})],
    "run_results": [{"invocation_id": "i", "deployment": "main", "invoked_at": OLD, "executed": True,
                     "results": [{"run_id": "finished", "ok": True}, {"run_id": "stopped", "ok": False}]}],
    "retention_policies": [{"policy_name": "payments", "source_table": "payment_txns", "key_column": "id", "time_column": "created_at",
                            "staging_table": "txn_staging", "destination": "payments"},
                           {"policy_name": "lost", "source_table": "none", "key_column": "id", "time_column": "t", "staging_table": "s"}],
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-tables-", dir="/tmp")
    for name, rows in TABLES.items():
        def full(row, schema):
            return {f.name: [full(x, f.dataType.elementType) for x in row[f.name]] if f.name == "results" else row.get(f.name) for f in schema}
        spark.createDataFrame([full(r, SCHEMAS[name]) for r in rows], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _store(spark, scratch, tables):
    return TableStore(spark, scratch, {n: f"{tables}/{n}.parquet" for n in TABLES})


def _ids(df, column="id"):
    return sorted(int(r[0]) for r in df.select(column).collect() if r[0] is not None)


def test_archives_merge_into_one_for_each_month(spark, scratch):
    def row(stage_id, run_id, **payload):
        return stage_id, run_id, OLD, json.dumps(payload)

    staging = spark.createDataFrame([
        row(1, "a", id=1, at="2020-01-31T23:30:00Z", note="first"), row(2, "a", id=2, at="2020-01-31T23:30:00-01:00", note=' "x",\r\n'),
        row(3, "b", id=1, at="2020-02-01T00:00:00Z", Fee="1.50"), row(4, "a", id=3, at=None, note="no time"),
        row(5, "b", at="2020-02-09T00:00:00Z", Fee=None), row(6, "b", id=None, at="2020-02-09T00:00:00Z", Fee=None),
        row(7, "a", id=4, at="2020-01-02T00:00:00Z", note="old"), row(8, "a", id=4, at="2020-01-02T00:00:00Z", note="new"),
    ], "stage_id long, run_id string, staged_at timestamp, payload string")
    store = TableStore(spark, scratch)
    old = export_runs(store, staging, f"{scratch}/old")
    kept = TableStore(spark, scratch)  # another store, as in a later process
    report = consolidate_archives(kept, old, newest_runs(staging), "id", "at", f"{scratch}/new")
    assert {r["month"]: tuple(r)[1:] for r in report.collect()} == {
        "2020-01": (["at", "id", "note"], 1, 1, 1), "2020-02": (["Fee", "at", "id", "note"], 4, 1, 2), None: (["at", "id", "note"], 1, 0, 1)}

    def text(month):
        return "".join(open(f, newline="").read() for f in sorted(glob.glob(f"{scratch}/new/month={month}/part-*")))

    assert text("2020-01") == "at,id,note\n2020-01-02T00:00:00Z,4,new\n" and text("none") == "at,id,note\n,3,no time\n"
    assert text("2020-02") == ('Fee,at,id,note\n' + ",2020-02-09T00:00:00Z,,\n" * 2 + "1.50,2020-02-01T00:00:00Z,1,\n"
                               + ',2020-01-31T23:30:00-01:00,2,\" \"\"x\"\",\r\n\"\n')
    assert sorted(os.listdir(f"{scratch}/old")) == ["a.merged", "b.merged"]
    none = export_runs(store, staging.limit(0), f"{scratch}/none")
    assert consolidate_archives(kept, none, newest_runs(staging), "id", "at", f"{scratch}/nothing").collect() == []


def _jobs(spark, name, work):
    """How many Spark jobs ``work`` takes."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        result = work()
    finally:
        spark.sparkContext._jsc.sc().clearJobGroup()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), result
