"""Reading staged payloads: keys, headers, flattened cells, CSV lines.

The header of a run is the sorted set of top-level member names over all of
its payloads, ordered by UTF-16 code units (case-sensitive, so ``Note`` sorts
before ``amount`` before ``note``).  Headers are tiny (one entry per distinct
member name), so they are joined back to the rows as one array per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cells import csv_cell, csv_record
from tidemark.functions.payload import (member_values, number_value, payload_id, payload_keys, payload_map,
                                        payload_members, payload_record, sort_utf16, utf16_order)


SHARES = 64


def with_row_key(staging: DataFrame) -> DataFrame:
    return staging.withColumn("row_key", payload_id("payload"))


def payload_key(staging: DataFrame) -> DataFrame:
    """``stage_id, run_id, row_key`` for every staging row."""
    return staging.select("stage_id", "run_id", payload_id("payload").alias("row_key"))


def run_rows(staging: DataFrame, run_id: str | None) -> DataFrame:
    """Rows of one run (exact, case-sensitive match), or all rows for None."""
    return staging if run_id is None else staging.where(F.col("run_id") == F.lit(run_id))


def _member_names(staging: DataFrame) -> DataFrame:
    """``run_id, key`` for each member name of a run.  Most payloads have the same names, so these are compared as lists first."""
    lists = staging.select("run_id", payload_keys("payload").alias("names")).distinct()
    # For explode(), Spark would look for empty lists beforehand, and read each payload again for that.
    return lists.select("run_id", F.explode_outer("names").alias("key")).where("key is not null")


def header_keys(staging: DataFrame) -> DataFrame:
    """``run_id, position, key``: each run's header in CSV order."""
    keys = _member_names(staging).distinct()
    w = Window.partitionBy("run_id").orderBy(utf16_order("key"))
    return keys.select("run_id", (F.row_number().over(w) - 1).cast("int").alias("position"), "key")


def header_arrays(staging: DataFrame) -> DataFrame:
    """``run_id, header``: each run's header as one array, in CSV order."""
    keys = _member_names(staging).groupBy("run_id").agg(F.collect_set("key").alias("keys"))
    return keys.select("run_id", sort_utf16("keys").alias("header"))


def with_header(staging: DataFrame) -> DataFrame:
    """Attach each run's header array to its rows.

    A run can hold most rows, so its rows meet copies of the header in SHARES places.
    """
    headers = header_arrays(staging).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    rows = staging.withColumn("_share", F.pmod(F.xxhash64("stage_id"), F.lit(SHARES)).cast("int"))
    return rows.join(headers, ["run_id", "_share"]).drop("_share")


def flatten_payload(staging: DataFrame) -> DataFrame:
    """``run_id, stage_id, key, value``: one row per staging row and header key.

    Absent members and JSON null give null; an empty string stays empty.
    """
    rows = with_header(staging).select("run_id", "stage_id", "header",
                                       payload_map("payload").alias("m"))
    return rows.select("run_id", "stage_id", F.explode("header").alias("key"), "m").select(
        "run_id", "stage_id", "key", F.col("m")[F.col("key")].alias("value"))


def cell_values(staging: DataFrame, header: list[str] | None = None) -> DataFrame:
    """Rows with ``header`` and ``values``: the member text per header key.

    A known header (one run) is applied as a literal; otherwise each run's
    header is computed and joined to its rows.  Rows of ``parsed_rows`` have their values already.
    """
    if "values" in staging.columns:
        return staging
    if header is None:
        rows = with_header(staging)
    else:
        rows = staging.withColumn("header", F.array(*[F.lit(k) for k in header]))
    if header is not None:
        rows = rows.withColumn("m", payload_map("payload"))
        return rows.withColumn("values", F.array(*[F.col("m")[F.lit(k)] for k in header])).drop("m")
    return rows.withColumn("values", member_values(payload_map("payload"), "header"))


def parsed_rows(staging_run: DataFrame, header: list[str], key: str) -> DataFrame:
    """``run_id, stage_id, row_key, keyed, values`` of one run, to be stored as payloads are costly to parse.

    ``keyed`` tells whether the payload has the member ``key``.
    """
    rows = staging_run.select("run_id", "stage_id", payload_record("payload", key, header).alias("record"))
    return rows.select("run_id", "stage_id", "record.*")


def csv_lines(staging: DataFrame, quote_cr: bool = False) -> DataFrame:
    """``run_id, stage_id, row_key, line`` with the cells in header order.

    The default is the original cell rule, where a lone CR is not quoted.
    """
    rows = cell_values(staging)
    return rows.select("run_id", "stage_id", payload_id("payload").alias("row_key"),
                       csv_record("values", quote_cr).alias("line"))


def header_line(header, quote_cr: bool = True):
    return csv_record(header, quote_cr)


def case_colliding_headers(staging: DataFrame) -> DataFrame:
    """``run_id, folded, keys`` for header keys differing only by letter case."""
    keys = header_keys(staging)
    grouped = (keys.groupBy("run_id", F.lower("key").alias("folded"))
               .agg(F.collect_set("key").alias("keys"))
               .where(F.size("keys") >= 2))
    return grouped.select("run_id", "folded", sort_utf16("keys").alias("keys"))


def payload_schema_drift(staging: DataFrame) -> DataFrame:
    """``key, payloads, share, runs, first_staged, last_staged`` per member name."""
    total = staging.count()
    per = (staging.select("run_id", "staged_at", F.explode(payload_keys("payload")).alias("key"))
           .groupBy("key")
           .agg(F.count(F.lit(1)).alias("payloads"),
                F.countDistinct("run_id").alias("runs"),
                F.min("staged_at").alias("first_staged"),
                F.max("staged_at").alias("last_staged")))
    return per.select(
        "key", "payloads", (F.col("payloads") / F.lit(float(max(total, 1)))).alias("share"),
        "runs", "first_staged", "last_staged")


def lossy_cell_audit(staging: DataFrame) -> DataFrame:
    """``run_id, key, nested, inexact`` per top-level member with a count.

    ``nested`` counts objects and arrays.  ``inexact`` counts numbers whose
    value changes when read as the nearest double (compared by value with the
    shortest decimal that round-trips that double), whatever their length.
    """
    typed = F.map_zip_with(payload_members("payload"), payload_map("payload"), lambda key, value, text: F.struct(
        F.schema_of_variant(value).alias("kind"), text.alias("text")))
    members = staging.select("run_id", F.explode(typed).alias("key", "v"))
    kind, text = F.col("v.kind"), F.col("v.text")
    is_nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE")
    inexact = is_number & (number_value(text) != number_value(text.try_cast("double").cast("string")))
    return (members.groupBy("run_id", "key")
            .agg(F.sum(is_nested.cast("bigint")).alias("nested"),
                 F.sum(inexact.cast("bigint")).alias("inexact"))
            .where((F.col("nested") > 0) | (F.col("inexact") > 0)))


def archive_size(staging: DataFrame) -> DataFrame:
    """``run_id, records, bytes``: exact records, UTF-8 bytes of the export.

    Each record and the header are followed by one LF.
    """
    rows = cell_values(staging)
    per_run = (rows.groupBy("run_id", "header")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.sum(F.octet_length(csv_record("values")) + 1).alias("_body")))
    return per_run.select(
        "run_id", "records",
        (F.col("_body") + F.octet_length(header_line(F.col("header"))) + 1).cast("bigint").alias("bytes"))


def cell_text(value):
    """Export-rule cell text of one value."""
    return csv_cell(value, True)
