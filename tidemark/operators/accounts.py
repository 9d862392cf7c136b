"""Rows of listed accounts in tables and staged payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """A number's text as a long, however it is written; null if it is none or has a fraction."""
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def payload_account(member: str, payload: str = "payload") -> Column:
    """The account that a staged payload names at its top level."""
    return whole_number(F.try_variant_get(F.parse_json(payload), f"$['{member}']", "string"))


def count_values(rows: DataFrame, value: Column, values: DataFrame) -> DataFrame:
    """``value, n``: the rows that hold each of ``values.value``."""
    return rows.select(value.alias("value")).join(F.broadcast(values), "value").groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def without_values(rows: DataFrame, value: Column, values: DataFrame) -> DataFrame:
    """The rows that hold none of ``values.value``; those without a value stay."""
    kept = rows.withColumn("_value", value).join(F.broadcast(values.withColumnRenamed("value", "_value")), "_value", "left_anti")
    return kept.select(*rows.columns)
