"""Attempts, missed months, lost keys and replayed runs against expected rows (all values are made up)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tidemark.functions.cutoffs import month_cutoff
from tidemark.operators.gaps import key_gaps, missed_months, retry_history
from tidemark.operators.replay import replay_monthly_runs
from tidemark.sources.schemas import ARCHIVE_PARTS, RUN_RESULTS

UTC = dt.timezone.utc


def _part(part_id, run, attempt, part, count, good=True, staged=10):
    return (part_id, run, attempt, part, count, dt.datetime(2025, 1, 1, 0, part_id), staged, "d", None, staged if good is not None else None,
            {True: "d", False: "D", None: None}[good])


def test_export_attempts(spark):
    parts = [_part(1, "a", 1, 1, 2), _part(2, "a", 2, 1, 2), _part(3, "a", 2, 2, 2, False), _part(4, "a", 2, 2, 2, staged=5),
             _part(5, "a", 3, 1, 1), _part(6, "b", 1, 1, 3), _part(7, "b", 1, 3, 3), _part(8, "c", 1, 1, 1), _part(9, "c", 1, 1, 1, None),
             _part(10, "d", 4, 2, 2), _part(11, "d", 4, 1, 1)]
    got = {r["run_id"]: tuple(r)[1:] for r in retry_history(spark.createDataFrame(parts, ARCHIVE_PARTS)).collect()}
    assert {k: v[:-1] for k, v in got.items()} == {"a": (3, 2, 15, 1), "b": (1, None, None, 0), "c": (1, None, None, 0), "d": (1, 4, 20, 0)}
    assert got["a"][-1].minute == 5 and got["c"][-1].minute == 9


def test_missed_months(spark):
    def document(name, at, *results, deployment="x"):
        return {f: None for f in RUN_RESULTS.fieldNames()} | {
            "invocation_id": name, "deployment": deployment, "invoked_at": dt.datetime(*at, tzinfo=UTC), "executed": bool(results),
            "results": [{"table": t, "ok": ok} | {k: None for k in ("moved", "skipped", "cutoff", "file_url", "folder_url", "error", "run_id", "staged")}
                        for t, ok in results] or None}

    docs = [document("1", (2025, 1, 31, 17, 29), ("T", False)), document("1", (2025, 1, 31, 17, 29), ("T", False)),
            document("2", (2025, 1, 31, 17, 30), ("T", True), ("U", None)), document("3", (2025, 4, 2), ("T", False), ("T", False), (None, True)),
            document("4", (2025, 5, 2), ("T", True)), document("5", (2025, 5, 31, 20)), document("6", (2025, 9, 1), deployment="y")]
    got = sorted(tuple(r)[:4] + (r["next_ok_at"] and r["next_ok_at"].month,) for r in missed_months(spark.createDataFrame(docs, RUN_RESULTS)).collect())
    assert got == [("x", "T", "2025-01", 1, 1), ("x", "T", "2025-03", 0, 5), ("x", "T", "2025-04", 2, 5), ("x", "T", "2025-06", 0, None),
                   ("x", "U", "2025-02", 1, None), *[("x", "U", f"2025-0{m}", 0, None) for m in (3, 4, 5, 6)]]


def test_lost_keys(spark):
    keys = [None, 1, 1, 2, 5, 7, -2**63, 2**63 - 1]
    got = sorted(map(tuple, key_gaps(spark.createDataFrame([(k,) for k in keys], "row_key bigint")).collect()))
    assert got == [(-2**63 + 1, 0, decimal.Decimal(2**63)), (3, 4, 2), (6, 6, 1), (8, 2**63 - 2, decimal.Decimal(2**63 - 9))]
    assert key_gaps(spark.createDataFrame([(3,)], "row_key bigint")).collect() == []


def test_replayed_runs_equal_runs_one_by_one(spark):
    step = dt.timedelta(hours=47, minutes=13, microseconds=7)
    rows = [(dt.datetime(2024, 1, 1, tzinfo=UTC) + step * i - dt.timedelta(days=i % 5 * 40), dt.datetime(2024, 1, 1, tzinfo=UTC) + step * i) for i in range(160)]
    edges = [dt.datetime(2024, m, 1, 17, 30, tzinfo=UTC) - dt.timedelta(microseconds=u) for m in (2, 3) for u in (0, 1)]
    rows += [(e, e) for e in edges] + [(None, edges[0]), (dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 29, 17, 35, tzinfo=UTC)),
                                       (dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 29, 17, 35, 0, 1, tzinfo=UTC))]
    got = replay_monthly_runs(spark.createDataFrame(rows, "t timestamp, came timestamp"), "t", "came", [1, 4]).collect()
    assert len(got) == 2 * 11
    for months in (1, 4):
        left = list(rows)
        for r in sorted((r for r in got if r["months"] == months), key=lambda r: r["as_of"]):
            as_of, cutoff = r["as_of"].replace(tzinfo=UTC), r["cutoff"].replace(tzinfo=UTC)
            moved = [x for x in left if x[1] <= as_of and x[0] and x[0] < cutoff]
            left = [x for x in left if x not in moved]
            assert (r["moved"], r["kept"]) == (len(moved), sum(x[1] <= as_of for x in left)), r
            assert (as_of + dt.timedelta(hours=6, minutes=25)).day == 1
            assert r["cutoff"] == spark.range(1).select(month_cutoff(F.lit(as_of), months)).first()[0]
