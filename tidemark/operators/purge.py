"""Deleting staged keys from a source, and comparing snapshots with it.

Deletion matches *staged keys*, never the cutoff: a row staged by the run is
removed whatever its current time, and an old row that was not staged stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.payload import json_value, payload_id, payload_keys

_SNAPSHOT_READ = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def staged_keys(staging_run: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-null ``row_key`` of a run's staging rows: the member ``key`` of their payloads."""
    return (staging_run.select(payload_id("payload", key).alias("row_key"))
            .where(F.col("row_key").isNotNull()).distinct())


def purged_keys(source: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Staged keys that match at least one source row, each once.

    The source is streamed against the (smaller) key set, so the join can be
    broadcast at run time when the key set is small; no source row moves.
    """
    present = (source.select(F.col(key).alias("row_key"))
               .join(keys.select("row_key"), "row_key", "left_semi"))
    return present.distinct()


def purge_rows(source: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The source without rows holding one of ``keys``; null keys are kept."""
    k = keys.select(F.col("row_key").alias(key))
    return source.join(k, key, "left_anti")


def valid_source_rows(source: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """For the given keys, one source row per *valid* key (all rows equal)."""
    cols = source.columns
    sub = source.join(keys.select(F.col("row_key").alias(key)), key, "left_semi")
    row = F.struct(*[F.col(c) for c in cols])
    g = sub.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return g.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select("_lo.*")


def stale_staged_payloads(staging: DataFrame, source: DataFrame, key: str,
                          schema: StructType, json_columns: tuple[str, ...] = ()) -> DataFrame:
    """``stage_id, run_id, row_key, changed`` for snapshots that differ.

    Members named like a source column are read as that column's type and
    compared null-safely with the current valid source row; other members,
    and columns without a member, are ignored.  Texts of ``json_columns`` are compared
    as JSON documents.
    """
    def differs(c: str) -> Column:
        one, other = F.col(f"_s.{c}"), F.col(f"_c.{c}")
        return ~json_value(one).eqNullSafe(json_value(other)) if c in json_columns else ~one.eqNullSafe(other)

    staged = staging.select("stage_id", "run_id", "payload",
                            payload_id("payload", key).alias("row_key"))
    keys = staged.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    current = valid_source_rows(source, key, keys)
    cols = [f.name for f in schema.fields]
    parsed = staged.select(
        "stage_id", "run_id", "row_key",
        payload_keys("payload").alias("_members"),
        F.from_json("payload", schema, _SNAPSHOT_READ).alias("_s"))
    cur = current.select(F.col(key).alias("row_key"), F.struct(*cols).alias("_c"))
    joined = parsed.join(cur, "row_key")
    diffs = [F.when(F.array_contains("_members", F.lit(c))
                    & differs(c), F.lit(c))
             for c in sorted(cols)]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (joined.select("stage_id", "run_id", "row_key", changed.alias("changed"))
            .where(F.size("changed") > 0))


def unchanged_only_keys(staging_run: DataFrame, source: DataFrame, key: str,
                        schema: StructType) -> DataFrame:
    """Staged keys of a run that are valid and whose every snapshot matches."""
    keys = staged_keys(staging_run, key)
    valid = valid_source_rows(source, key, keys).select(F.col(key).alias("row_key"))
    stale = stale_staged_payloads(staging_run, source, key, schema).select("row_key").distinct()
    return valid.join(stale, "row_key", "left_anti")
