from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import iso_instant
from tidemark.operators import purge as pg
from tidemark.operators import selection as sel

CUTOFF = "2025-04-01T17:30:00Z"
SCHEMA = "id bigint, created_at timestamp, v string"


def _rows(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, created_at string, v string")
    return df.select("id", iso_instant(F.col("created_at")).alias("created_at"), "v")


def test_strict_cutoff_and_null_times(spark):
    df = _rows(spark, [(1, "2025-04-01T17:29:59.999999Z", "a"), (2, "2025-04-01T17:30:00Z", "b"),
                       (3, None, "c"), (4, "2020-01-01T00:00:00Z", "d")])
    cut = iso_instant(F.lit(CUTOFF))
    assert sorted(r["id"] for r in sel.select_expired(df, "created_at", cut).collect()) == [1, 4]
    assert sorted(r["id"] for r in sel.select_retained(df, "created_at", cut).collect()) == [2, 3]
    # The smallest key comes first although id 4 is older.
    keys = sel.valid_expired_keys(df, "id", "created_at", cut)
    assert [r["row_key"] for r in sel.next_batch(keys, 1).collect()] == [1]


def test_key_validity_repeats_and_conflicts(spark):
    df = _rows(spark, [(1, "2020-01-01T00:00:00Z", "a"), (1, "2020-01-01T00:00:00Z", "a"),
                       (2, "2020-01-01T00:00:00Z", "a"), (2, "2020-01-01T00:00:00Z", "b"),
                       (3, "2020-01-01T00:00:00Z", "a"), (3, "2030-01-01T00:00:00Z", "a"),
                       (None, "2020-01-01T00:00:00Z", "z"), (4, "2020-01-02T00:00:00Z", None)])
    cut = iso_instant(F.lit(CUTOFF))
    valid = sel.valid_expired_rows(df, "id", "created_at", cut)
    assert sorted(r["id"] for r in valid.collect()) == [1, 4]
    assert valid.count() == 2


def test_purge_matches_staged_keys_not_cutoff(spark):
    src = _rows(spark, [(1, "2030-01-01T00:00:00Z", "new row with a staged key"),
                        (5, "2020-01-01T00:00:00Z", "old row not staged"), (None, None, "x")])
    keys = spark.createDataFrame([(1,), (1,), (6,)], "row_key bigint")
    assert [r["row_key"] for r in pg.purged_keys(src, "id", keys).collect()] == [1]
    left = pg.purge_rows(src, "id", keys)
    assert sorted((r["id"] or 0) for r in left.collect()) == [0, 5]


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=60,
                     unique=True),
       n=st.integers(min_value=1, max_value=7))
def test_assign_batches_law(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "row_key bigint").repartition(3)
    got = {r["row_key"]: r["batch"] for r in sel.assign_batches(df, n).collect()}
    expect = {k: i // n for i, k in enumerate(sorted(keys))}
    assert got == expect


def test_batch_size_below_one_is_rejected(spark):
    import pytest
    with pytest.raises(ValueError):
        sel.next_batch(spark.range(3).withColumnRenamed("id", "row_key"), 0)


def test_select_expired_pushes_cutoff_into_scan(spark, data_dir):
    from tidemark.jobs import sources
    plan = sources.select_expired(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at," in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rows_are_compared_whole_only_where_they_share_a_key(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (3, "d"), (None, "e"), (None, "e"), (None, "f"), (4, None)],
                                 "id bigint, text string")
    assert sorted(map(str, sel.distinct_rows(rows, "id").collect())) == sorted(map(str, rows.distinct().collect()))
    single = sel.distinct_rows(spark.range(9).withColumn("text", F.lit("made up")), "id")
    assert "LeftAnti" in single._jdf.queryExecution().optimizedPlan().toString() and single.count() == 9
