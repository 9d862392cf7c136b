"""Merging a table's overlapping archives into one for each month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import iso_instant, utc_month
from tidemark.functions.payload import sort_utf16
from tidemark.sources.archive import read_archive, read_archives, record_line, write_archives
from tidemark.sources.tables import TableStore, rename_folder

#: Stands for the month of records without a time.
NO_MONTH = "none"


def merge_records(store: TableStore, archives: Mapping[str, str], newest: DataFrame, key: str, time_col: str) -> DataFrame:
    """One record for each key in the ``archives``, with its month in UTC and the number of its other ``copies``.

    ``newest`` has the run whose record to take for each key; of several in that run, it is the last
    one.  Records without a key are all kept.
    """
    names = {folder.rsplit("/", 1)[-1]: run for run, folder in archives.items()}
    runs = store.spark.createDataFrame(list(names.items()), "archive string, run_id string")
    rows = read_archives(store.spark, list(archives.values())).join(F.broadcast(runs), "archive").select(
        F.col("record")[key].cast("bigint").alias("row_key"), "run_id", "ordinal", "record")
    # A record without a key is a group of its own, so that many of them don't meet in one task.
    group = F.coalesce(F.col("row_key").cast("string"), F.concat_ws(":", "ordinal", "run_id"))
    last = newest.select(F.col("row_key").cast("string").alias("group"), F.col("run_id").alias("newest_run"))
    rank = F.struct(F.coalesce(F.col("run_id") == F.col("newest_run"), F.lit(False)), "run_id", "ordinal")
    merged = rows.withColumn("group", group).join(last, "group", "left").groupBy("group").agg(
        F.max_by(F.struct("row_key", "run_id", "ordinal", "record"), rank).alias("kept"),
        (F.count(F.lit(1)) - 1).alias("copies"))
    time = iso_instant(F.col("record")[time_col])
    month = F.when(time.isNull(), NO_MONTH).otherwise(utc_month(time))
    return merged.select("kept.*", "copies").withColumn("month", month)


def _check(store: TableStore, folder: str, headers: DataFrame, lines: DataFrame) -> None:
    """Read the new archives back and compare each one's header and records with those that it should hold."""
    months = {f"month={r['month']}": r for r in headers.collect()}
    known = store.spark.createDataFrame([(a, r["month"], r["header"]) for a, r in months.items()],
                                        "archive string, month string, header array<string>")
    found = read_archive(store.spark, [f"{folder}/{a}" for a in months], max(len(r["header"]) for r in months.values()))
    cells = F.slice("cells", F.lit(1), F.size("header"))
    found = found.join(F.broadcast(known), "archive").withColumn("line", record_line(cells))
    if found.where(F.col("is_header") & (cells != F.col("header"))).count():
        raise RuntimeError(f"an archive in {folder} has another header than its records need")
    totals = F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("digest")
    old, new = (x.groupBy("month").agg(*totals) for x in (lines, found.where("not is_header")))
    if wrong := old.exceptAll(new).union(new.exceptAll(old)).select("month").distinct().collect():
        raise RuntimeError(f"archives in {folder} do not hold the old records of {sorted(r['month'] for r in wrong)}")


def consolidate_archives(store: TableStore, archives: Mapping[str, str], newest: DataFrame, key: str, time_col: str,
                         folder: str) -> DataFrame:
    """Replace ``archives``, which has a folder for each run, by one archive for each month in ``folder``.

    ``merge_records`` says which records stay.  Cells keep their text, and a month's header has every
    name that the archives of its records have.  The new archives, ``month=2024-05`` and so on, are
    read back and compared before an old one goes.  Old ones are deleted if this store wrote them, and
    otherwise get the ending ``.merged``.  After a failure the old archives are whole; start again
    with another ``folder``.

    Returns ``month, header, records, copies, runs`` for each new archive: the records in it, the
    other old records of their keys, and the runs that the records come from.  The month is null for
    the archive of records without a time, ``month=none``.
    """
    merged = merge_records(store, archives, newest, key, time_col).checkpoint()
    report = merged.groupBy("month").agg(
        sort_utf16(F.array_distinct(F.flatten(F.collect_set(F.map_keys("record"))))).alias("header"),
        F.count(F.lit(1)).alias("records"), F.sum("copies").alias("copies"), F.count_distinct("run_id").alias("runs")).checkpoint()
    months = report.collect()  # as many as the archives span
    if months:
        rows = merged.join(F.broadcast(report.select("month", "header")), "month")
        line = record_line(F.transform(F.col("header"), lambda name: F.col("record")[name]))
        headers = {r["month"]: r["header"] for r in months}
        write_archives(rows, line, "month", headers, ["row_key", "run_id", "ordinal"], store.own.new(folder),
                       sum(r["records"] for r in months))
        _check(store, folder, report, rows.withColumn("line", line))
    for old in archives.values():
        if not store.own.remove(old):
            rename_folder(store.spark, old, f"{old}.merged")
    return report.withColumn("month", F.nullif("month", F.lit(NO_MONTH)))
