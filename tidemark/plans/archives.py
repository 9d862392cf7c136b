"""Archives of many runs together: writing, loading, merging by month and erasing accounts."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.cells import csv_record
from tidemark.functions.payload import member_values, payload_id, payload_map
from tidemark.operators.accounts import whole_number
from tidemark.operators.payloads import header_arrays
from tidemark.plans.restore import typed_cell
from tidemark.sources.archive import (archive_folders, archive_headers, read_archive, read_archives, read_lines, record_line,
                                      write_archives)
from tidemark.sources.tables import TableStore, rename_folder


def export_runs(store: TableStore, staging: DataFrame, folder: str, key: str = "id") -> dict[str, str]:
    """Write one archive for each run in ``staging``, all in one job; returns the folder of each run's."""
    headers = {r["run_id"]: r["header"] for r in header_arrays(staging.where("run_id is not null")).collect()}
    if not headers:
        return {}
    names = store.spark.createDataFrame(list(headers.items()), "run_id string, header array<string>")
    rows = staging.join(F.broadcast(names), "run_id").select(
        "run_id", payload_id("payload", key).alias("row_key"), "stage_id", "header", "payload")
    line = csv_record(member_values(payload_map("payload"), "header"))
    new = store.own.new(f"{folder}/_new-{uuid.uuid4().hex[:12]}")
    write_archives(rows, line, "run_id", headers, ["row_key", "stage_id"], new, staging.count())
    found = {}
    for run, written in sorted(archive_folders(store.spark, new).items()):
        found[run] = store.own.new(f"{folder}/{run}")
        rename_folder(store.spark, written, found[run])
    store.own.remove(new)
    return found


def newest_runs(staging: DataFrame, key: str = "id") -> DataFrame:
    """``row_key, run_id``: the run that staged each key last, by stage id."""
    return (staging.select(payload_id("payload", key).alias("row_key"), "run_id", "stage_id").where("row_key is not null")
            .groupBy("row_key").agg(F.max_by("run_id", "stage_id").alias("run_id")))


def newest_records(store: TableStore, archives: Mapping[str, str], newest: DataFrame, key: str) -> DataFrame:
    """``row_key, run_id, record``: one record for each key in the ``archives``, which has a folder for each run.

    ``newest`` says which run's record to take; of several in that run, it is the last one.
    """
    names = {folder.rsplit("/", 1)[-1]: run for run, folder in archives.items()}
    runs = store.spark.createDataFrame(list(names.items()), "archive string, run_id string")
    rows = read_archives(store.spark, list(archives.values())).join(F.broadcast(runs), "archive")
    rows = rows.select(F.col("record")[key].cast("bigint").alias("row_key"), "run_id", "ordinal", "record")
    return rows.join(newest, ["row_key", "run_id"]).groupBy("row_key", "run_id").agg(
        F.max_by("record", "ordinal").alias("record"))


def load_archives(store: TableStore, archives: Mapping[str, str], newest: DataFrame, key: str, schema: StructType,
                  old_names: Mapping[str, str] | None = None) -> DataFrame:
    """Load archives with differing headers into one table of ``schema``, plus the ``run_id`` of each row.

    Each key comes once (see ``newest_records``).  A record's cells fill the columns of the same
    name; empty cells and missing names give null, and other names are dropped.  ``old_names`` maps
    a column to an earlier name, whose cell fills it where its own is empty.  A cell that does not
    read as its column's type fails the job.
    """
    def cell(name: str) -> Column:
        return F.nullif(F.col("record")[name], F.lit(""))

    columns = []
    for f in schema.fields:
        text = F.coalesce(cell(f.name), cell(old_names[f.name])) if f.name in (old_names or {}) else cell(f.name)
        value = typed_cell(text, f.dataType)
        unreadable = F.raise_error(F.concat(F.lit(f"archived {f.name} does not read as {f.dataType.simpleString()}: "), text))
        columns.append(F.when(text.isNotNull() & value.isNull(), unreadable.cast(f.dataType)).otherwise(value).alias(f.name))
    return newest_records(store, archives, newest, key).select(*columns, "run_id")


def count_in_archives(store: TableStore, archives: list[str], member: str, values: DataFrame) -> DataFrame:
    """``archive, value, n``: the records of each archive that hold one of ``values.value`` in ``member``."""
    records = read_archives(store.spark, archives).select("archive", whole_number(F.col("record")[member]).alias("value"))
    return records.join(F.broadcast(values), "value").groupBy("archive", "value").agg(F.count(F.lit(1)).alias("n"))


def erase_from_archives(store: TableStore, archives: Iterable[str], member: str, values: DataFrame) -> DataFrame:
    """Remove the records that hold one of ``values.value`` in ``member``; returns ``value, removed``.

    Archives without such records are not touched.  The others are written anew in one job, each under
    its own header and in its order, checked, and only then put in the old ones' places.  An old one is
    deleted if this store wrote it, and otherwise stays beside it with the ending ``.erased``.
    """
    archives = list(archives)
    found = count_in_archives(store, archives, member, values).checkpoint()
    hit = {r["archive"] for r in found.select("archive").distinct().collect()}
    touched = sorted(dest for dest in archives if dest.rsplit("/", 1)[-1] in hit)
    for parent, some in groupby(touched, lambda dest: dest.rsplit("/", 1)[0]):
        _rewrite_without(store, parent, list(some), member, values)
    return found.groupBy("value").agg(F.sum("n").alias("removed"))


def _rewrite_without(store: TableStore, parent: str, archives: list[str], member: str, values: DataFrame) -> None:
    """Replace the ``archives`` in one folder, written and checked together, by ones without the records of ``values``."""
    headers = archive_headers(store.spark, archives)
    value = whole_number(F.try_element_at("cells", F.array_position("header", F.lit(member)).cast("int")))
    rest = read_lines(store.spark, archives, headers).withColumn("value", value).join(F.broadcast(values), "value", "left_anti")
    counts = {r["archive"]: r["count"] for r in rest.groupBy("archive").count().collect()}
    new = store.own.new(f"{parent}/_new-{uuid.uuid4().hex[:12]}")
    write_archives(rest.select("archive", "ordinal", "cells"), record_line(F.col("cells")), "archive", headers, ["ordinal"],
                   new, sum(counts.values()))
    written = archive_folders(store.spark, new)
    lines = read_archive(store.spark, list(written.values()), max(map(len, headers.values()))).where("not is_header")
    held = {r["archive"]: r["count"] for r in lines.groupBy("archive").count().collect()}
    for dest in archives:
        name = dest.rsplit("/", 1)[-1]
        if held.get(written[name].rsplit("/", 1)[-1], 0) != counts.get(name, 0):
            raise RuntimeError(f"{written[name]} does not hold {counts.get(name, 0)} records")
    for dest in archives:
        old = f"{dest}.erased"
        store.own.rename(dest, old)
        rename_folder(store.spark, written[dest.rsplit("/", 1)[-1]], store.own.new(dest))
        store.own.remove(old)
    store.own.remove(new)
