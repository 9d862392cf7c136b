"""Sizing an archive before running it: counts, estimates, quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import DAY_MICROS, utc_month
from tidemark.operators.selection import expired, select_expired


def expired_by_month(df: DataFrame, key: str, time_col: str, cutoff: Column) -> DataFrame:
    """``month, rows, keys, amount`` of expired rows by UTC month of their time."""
    e = select_expired(df, time_col, cutoff).select(
        utc_month(F.col(time_col)).alias("month"), F.col(key).alias("_k"), "amount")
    return e.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_k").alias("keys"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"))


def approx_expired_count(df: DataFrame, time_col: str, cutoff: Column) -> int:
    """How many rows a run would archive, before keys are validated.

    One filtered count that reads the time column alone, at every table size.
    """
    return df.select(time_col).where(expired(df, time_col, cutoff)).count()


def age_quantiles(df: DataFrame, time_col: str, cutoff: Column, as_of: Column,
                  qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``q, age_days`` of expired rows, age = (as_of - time) in days."""
    age = (F.unix_micros(as_of) - F.unix_micros(F.col(time_col))) / F.lit(float(DAY_MICROS))
    e = select_expired(df, time_col, cutoff).select(age.alias("age"))
    arr = e.agg(F.percentile_approx("age", list(qs), accuracy).alias("a"))
    return arr.select(F.posexplode("a").alias("i", "age_days")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "age_days")
