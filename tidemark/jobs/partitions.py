"""Jobs over sources that are stored by day."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import SOURCES, STAGING_OF, largest_run, new_store, policy, read
from tidemark.operators.selection import utc_day
from tidemark.operators.staging_audit import staged_ids
from tidemark.plans import partitions as pt
from tidemark.sources.staging import read_staging


def purge_partitioned_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store payment_txns by day, then delete the largest staged run's keys from the days that hold them."""
    store = new_store(spark, "purge_partitioned_source", tables_dir, ["payment_txns", "txn_staging"])
    by_day = replace(policy("payment_txns"), day_col="day")
    pt.store_by_day(store, by_day)
    return pt.purge_days(store, by_day, largest_run(read_staging(store, by_day.staging)))


def purge_plan_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each staged run and day of its source, the keys and rows that a purge would meet."""
    plans = []
    for name, (_, key, time_col) in SOURCES.items():
        source = read(spark, tables_dir, name)
        plan = pt.plan_purges(source.withColumn("day", utc_day(source, time_col)), key, "day",
                              staged_ids(read(spark, tables_dir, STAGING_OF[name])))
        plans.append(plan.select(F.lit(name).alias("source_table"), "*"))
    return reduce(DataFrame.union, plans)
