"""Source key audits: null keys and keys shared by differing rows.

Rows are compared whole, by the rule that archive runs go by, and only where
several rows hold the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.selection import compare_rows


def invalid_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or also held by a differing row."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    conflicting = compare_rows(df, key, repeated).where("not _equal").select(key)
    return df.where(F.col(key).isNull()).unionByName(df.join(conflicting, key, "left_semi"))


def invalid_keys(rows: DataFrame, key: str) -> DataFrame:
    """``row_key, reason, rows, versions`` for each key of ``invalid_rows``."""
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    reason = F.when(F.col("row_key").isNull(), F.lit("null_key")).otherwise(F.lit("conflicting_key"))
    return versions.groupBy(F.col(key).alias("row_key")).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")).select(
        "row_key", reason.alias("reason"), "rows", "versions")
