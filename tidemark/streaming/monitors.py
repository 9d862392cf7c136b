"""Continuous monitors over staging rows and run result documents.

Both read their table as a stream of appended files and write to Spark's
file sink, whose commit log makes every micro-batch land exactly once; the
checkpoint keeps the source offsets, so a restarted stream neither skips nor
repeats files.  Totals are computed when read, from the sink's table, so they
do not depend on how rows were split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.payload import payload_id
from tidemark.sources.schemas import RUN_RESULTS, STAGING


def _stream(spark: SparkSession, source: str, schema, file_glob: str | None):
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r.parquet(source)


def track_staging(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Stream staging rows as narrow ``(run_id, row_key, stage_id, staged_at)``.

    ``source`` is the folder files arrive in; ``file_glob`` optionally picks
    the files of one table in a shared folder.
    """
    rows = (_stream(spark, source, STAGING, file_glob)
            .select("run_id", payload_id("payload").alias("row_key"), "stage_id", "staged_at"))
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(sink)


def staging_totals(spark: SparkSession, sink: str) -> DataFrame:
    """``run_id, rows, keys, last_staged`` over everything tracked so far."""
    rows = spark.read.parquet(sink)
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("row_key").alias("keys"),
        F.max("staged_at").alias("last_staged"))


def track_failures(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Stream one alert per failed table of each invocation.

    A document delivered again, at any time, is dropped by the stream's
    de-duplication state on ``invocation_id`` (one entry per invocation).
    """
    docs = _stream(spark, source, RUN_RESULTS, file_glob).dropDuplicates(["invocation_id"])
    failed = (docs.select("invocation_id", "deployment", "invoked_at",
                          F.explode(F.filter(F.coalesce("results", F.array()),
                                             lambda r: ~F.coalesce(r["ok"], F.lit(False))))
                          .alias("r"))
              .select("invocation_id", "deployment", "invoked_at",
                      F.col("r.table").alias("table_name"), F.col("r.error").alias("error")))
    w = failed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(sink)


def failure_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
