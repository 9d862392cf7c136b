"""Staging and auditing payloads of awkward keys, numbers and names (all values made up)."""

import pytest
from pyspark.sql import functions as F

from tidemark.jobs.streams import staging_stream_monitor
from tidemark.functions.payload import payload_id, payload_record
from tidemark.operators.payloads import (archive_size, case_colliding_headers, cell_values, csv_lines, header_arrays,
                                         lossy_cell_audit, parsed_rows)
from tidemark.plans.archive import Period, Policy, archive_table, candidate_snapshots, drain_stage_batches
from tidemark.sources.schemas import STAGING
from tidemark.sources.staging import append_snapshots, read_staging
from tidemark.sources.tables import TableStore

AS_OF = "2025-09-30T17:35:00Z"


def _staging(spark, payloads, run="run"):
    rows = spark.createDataFrame(list(enumerate(payloads)), "stage_id bigint, payload string")
    return rows.select("stage_id", F.lit(run).alias("run_id"), "payload",
                       F.timestamp_seconds(F.col("stage_id")).alias("staged_at")).to(STAGING)


def test_stage_ids_follow_each_other_however_far_apart_keys_are(spark, scratch):
    store = TableStore(spark, scratch)
    for run in ("a", "b", "c"):
        snaps = spark.createDataFrame([(4 * 10**18, '{"id":4000000000000000000}'), (1, '{"id":1}')],
                                      "row_key bigint, payload string")
        append_snapshots(store, "staging", snaps, run)
    rows = read_staging(store, "staging").orderBy("stage_id").collect()
    assert [(r["stage_id"], r["run_id"], len(r["payload"])) for r in rows] == [
        (1, "a", 8), (2, "a", 26), (3, "b", 8), (4, "b", 26), (5, "c", 8), (6, "c", 26)]


@pytest.mark.parametrize("size, expected", [
    (2, [(0, 2, 1, 5), (1, 1, 9, 9)]), (3, [(0, 3, 1, 9), (1, 0, None, None)]), (9, [(0, 3, 1, 9)])])
def test_rounds_end_with_one_that_falls_short(spark, scratch, size, expected):
    store = TableStore(spark, scratch)
    store.write("src", spark.createDataFrame([(9,), (1,), (5,)], "id bigint").withColumn(
        "at", F.lit("2020-01-01").cast("timestamp")))
    policy = Policy("src", "src", "id", "at", "staging", None)
    rounds = drain_stage_batches(store, policy, AS_OF, Period(), "run", size)
    assert [tuple(r) for r in rounds.orderBy("round").collect()] == expected
    again = drain_stage_batches(store, policy, AS_OF, Period(), "run", size)
    assert [tuple(r) for r in again.collect()] == [(0, 0, None, None)]
    assert read_staging(store, "staging").count() == 3


def test_numbers_that_a_double_changes_are_counted_at_any_length(spark):
    exact = ["5", "-0.0", "129129.93", "1.0E7", "1" + "0" * 28, "0.1", '"9007199254740993"', "null", "true"]
    changed = ["9007199254740993", "0.123456789012345678901", "1" * 39, "12345678901234567890123E2", "1e999"]
    payloads = [f'{{"exact":{x}}}' for x in exact] + [f'{{"changed":{x}}}' for x in changed] + [
        '{"inner":{"n":9007199254740993}}', '{"inner":[]}']
    rows = lossy_cell_audit(_staging(spark, payloads)).orderBy("key").collect()
    assert [tuple(r) for r in rows] == [("run", "changed", 0, 5), ("run", "inner", 2, 0)]


def test_a_refused_archive_leaves_the_source_alone(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("src", spark.createDataFrame([(1, "2020-01-01")], "id bigint, at string").withColumn(
        "at", F.col("at").cast("timestamp")))
    store.append("staging", _staging(spark, ['{"id":7,"AT":"x"}']), ["run_id"])
    policy = Policy("src", "src", "id", "at", "staging", f"{scratch}/archives", ignores_case=True)
    row = archive_table(store, policy, AS_OF, Period(), "run").first()
    assert not row["ok"] and "AT, at" in row["error"]
    assert store.read("src").count() == 1


def test_lines_and_sizes_use_the_header_of_their_own_run(spark):
    both = _staging(spark, ['{"id":1,"a":2.50}', '{"id":2}'], "x").union(_staging(spark, ['{"id":3,"b":"é"}'], "y"))
    lines = {(r["run_id"], r["row_key"]): r["line"] for r in csv_lines(both).collect()}
    assert lines == {("x", 1): "2.50,1", ("x", 2): ",2", ("y", 3): "é,3"}
    assert {tuple(r) for r in archive_size(both).collect()} == {("x", 2, 5 + 7 + 3), ("y", 1, 5 + 5)}


def test_streams_read_tables_made_of_part_files(spark, scratch):
    _staging(spark, ['{"id":1}', '{"id":1}', '{"id":2}']).repartition(3).write.parquet(f"{scratch}/txn_staging.parquet")
    row = staging_stream_monitor(spark, scratch).first()
    assert (row["run_id"], row["rows"], row["keys"], row["last_staged"].second) == ("run", 3, 2, 2)


def _plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")


def test_a_payload_read_once_gives_the_same_values(spark):
    payloads = ['{"id":1,"a":1.50,"b":{"z":"x\\"y","a":null},"c":["1",true,"é"]}', '{"id":-0,"a":-0.0,"b":{"z":1.50},"c":[1.0,2]}',
                '{"id":3,"a":"\\ud83d\\ude00 \\ud800","b":{"k":"\\u001f\\n"},"c":[[1]]}', ' {"id":10.0, "a" : 1E5, "b" : [ ], "c" : { } } ',
                '{"id":null,"a":"[x","b":{"😀":"1","￮":"2"},"c":false}', '{"id":6,"a":' + "12" * 30 + ',"b":{"n":{"m":"1"}}}']
    staging, header = _staging(spark, payloads), ["a", "b", "c", "id"]
    expected = cell_values(staging, header).select("stage_id", payload_id().alias("row_key"), "values").orderBy("stage_id").collect()
    rows = parsed_rows(staging, header, "id")
    assert rows.select("stage_id", "row_key", "values").orderBy("stage_id").collect() == expected
    assert rows.where("keyed").count() == len(payloads)
    read = staging.select(payload_record("payload", "id", header).alias("r")).where("r.values[0] = '1.50'")
    assert read.first()["r"]["values"] == ["1.50", '{"a":null,"z":"x\\"y"}', '["1",true,"é"]', "1"]
    assert "arrowevalpython" in _plan(rows)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        parsed_rows(_staging(spark, ['{"id":1,"a":1,"a":2}']), header, "id").collect()


def test_keys_and_names_are_found_in_one_reading_of_a_payload(spark):
    staging = spark.createDataFrame([("r", '{"id":1,"b":2}'), ("r", '{"a":null,"id":2}'), ("r", "{}")], "run_id string, payload string")
    assert header_arrays(staging).collect() == [("r", ["a", "b", "id"])]
    assert _plan(header_arrays(staging)).count("jsonobjectkeys") == 1
    assert _plan(staging.select(payload_id().alias("k"))).count("parsejson") == 1


def test_rows_are_written_as_json_after_they_are_put_in_order(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("src", spark.createDataFrame([(2, None), (1, "x")], "id bigint, note string").withColumn(
        "at", F.lit("2020-01-01").cast("timestamp")))
    rows = candidate_snapshots(store, Policy("src", "src", "id", "at", "staging", None), F.lit("2021-01-01").cast("timestamp"), "run")
    assert "json" not in _plan(rows)
    append_snapshots(store, "staging", rows, "run")
    assert [r["payload"] for r in read_staging(store, "staging").orderBy("stage_id").collect()] == [
        '{"id":1,"note":"x","at":"2020-01-01T00:00:00.000000+00:00"}', '{"id":2,"note":null,"at":"2020-01-01T00:00:00.000000+00:00"}']
