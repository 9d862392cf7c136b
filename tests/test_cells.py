import pytest
from pyspark.sql import functions as F

from tidemark.functions.cells import csv_cell
from tidemark.operators import payloads as pl

CASES = [
    (None, "", ""), ("", "", ""), ("a,b", '"a,b"', '"a,b"'), ('say "hi"', '"say ""hi"""', '"say ""hi"""'),
    ("x\ny", '"x\ny"', '"x\ny"'), ("cr\ronly", "cr\ronly", '"cr\ronly"'),
    ("  spaced  ", "  spaced  ", "  spaced  "), ("back\\slash", "back\\slash", "back\\slash"),
    ("日本語", "日本語", "日本語"),
]


@pytest.mark.parametrize("value,original,export", CASES)
def test_cell_rules(spark, value, original, export):
    df = spark.createDataFrame([(value,)], "v string")
    r = df.select(csv_cell(F.col("v"), quote_cr=False).alias("o"),
                  csv_cell(F.col("v"), quote_cr=True).alias("e")).first()
    assert (r["o"], r["e"]) == (original, export)


def _staging(spark, payloads, run="r1"):
    rows = [(i + 1, run, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "stage_id bigint, run_id string, payload string").withColumn(
        "staged_at", F.current_timestamp())


def test_ragged_payloads_share_one_header(spark):
    st = _staging(spark, ['{"id":1,"b":"x"}', '{"id":2,"a":null,"Z":true}', '{"id":3,"a.b":5.0}'])
    header = [r["key"] for r in pl.header_keys(st).orderBy("position").collect()]
    assert header == ["Z", "a", "a.b", "b", "id"]
    lines = [r["line"] for r in pl.csv_lines(st).orderBy("stage_id").collect()]
    assert lines == [",,,x,1", "true,,,,2", ",,5.0,,3"]


def test_exact_numbers_and_nested_values(spark):
    st = _staging(spark, ['{"id":9007199254740993,"amt":12345678901234567.89,"o":{"x":1},"l":[1,2]}'])
    vals = {r["key"]: r["value"] for r in pl.flatten_payload(st).collect()}
    assert vals["id"] == "9007199254740993"
    assert vals["amt"] == "12345678901234567.89"
    assert vals["o"] == '{"x":1}' and vals["l"] == "[1,2]"


def test_case_differing_keys_stay_apart(spark):
    st = _staging(spark, ['{"id":1,"Note":"a","note":null}', '{"id":2,"note":"b"}'])
    header = [r["key"] for r in pl.header_keys(st).orderBy("position").collect()]
    assert header == ["Note", "id", "note"]
    coll = pl.case_colliding_headers(st).collect()
    assert [(r["folded"], list(r["keys"])) for r in coll] == [("note", ["Note", "note"])]


def test_lossy_audit_counts_nested_and_inexact(spark):
    st = _staging(spark, ['{"id":1,"big":9007199254740993,"ok":129129.93,"d":1.0E7,"o":{"a":1}}'])
    got = {r["key"]: (r["nested"], r["inexact"]) for r in pl.lossy_cell_audit(st).collect()}
    assert got == {"big": (0, 1), "o": (1, 0)}


def test_numbers_keep_their_digits(spark):
    st = _staging(spark, ['{"id":1,"a":262431.40,"b":-1.50e+3,"s":"1.50, \\"2.0\\"","n":{"x":1.50},"l":[1],"t":true}'])
    vals = {r["key"]: r["value"] for r in pl.flatten_payload(st).collect()}
    assert (vals["a"], vals["b"], vals["s"], vals["t"]) == ("262431.40", "-1.50e+3", '1.50, "2.0"', "true")
    assert vals["l"] == "[1]"


def test_a_text_id_fails(spark):
    assert [r["row_key"] for r in pl.payload_key(_staging(spark, ['{"id":12}', '{"id":null}', '{}'])).collect()] == [12, None, None]
    with pytest.raises(Exception, match="not an integer"):
        pl.payload_key(_staging(spark, ['{"id":"12"}'])).collect()
