"""Sources stored by day: purges that rewrite only the days that hold staged keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.payloads import run_rows
from tidemark.operators.purge import purge_rows, staged_keys
from tidemark.operators.selection import utc_day
from tidemark.plans.archive import Policy, read_source, replace_days
from tidemark.sources.staging import read_staging
from tidemark.sources.tables import TableStore


def store_by_day(store: TableStore, policy: Policy) -> None:
    """Write the policy's source anew, partitioned by the UTC date of its time.

    Rows without a time form a partition of their own.  The rows of a day meet before they
    are written, so that it has few files; Spark splits a day that is much larger than others.
    """
    rows = store.read(policy.source, policy.schema)
    rows = rows.withColumn(policy.day_col, utc_day(rows, policy.time_col))
    store.write(policy.source, rows, [policy.day_col])


def plan_purges(source: DataFrame, key: str, day: str, keys: DataFrame) -> DataFrame:
    """What purging each run would do to each day of a source.

    ``keys`` has ``run_id, row_key``.  Returns ``run_id, day, staged_keys,
    rows_to_delete, rows_to_keep`` for the days that hold a staged key of the run; each run
    is planned alone.  The source's rows are first counted per key and day, so the join
    meets one row for each of these, however often a key is repeated or staged.
    """
    held = source.groupBy(F.col(day).alias("day"), F.col(key).alias("row_key")).agg(F.count(F.lit(1)).alias("_rows"))
    whole = held.groupBy("day").agg(F.sum("_rows").alias("_all"))
    hits = (held.join(keys.where("row_key is not null").distinct(), "row_key").groupBy("run_id", "day")
            .agg(F.count(F.lit(1)).alias("staged_keys"), F.sum("_rows").alias("rows_to_delete")))
    days = whole.withColumnRenamed("day", "_day")
    return hits.join(days, F.col("day").eqNullSafe(F.col("_day"))).select(
        "run_id", "day", "staged_keys", "rows_to_delete", (F.col("_all") - F.col("rows_to_delete")).alias("rows_to_keep"))


def purge_days(store: TableStore, policy: Policy, run_id: str) -> DataFrame:
    """Delete one run's staged keys for good from a source that is stored by day.

    Days that hold none of them keep their files.  The others are written anew, and
    their old files go once the new ones are complete.  (Files that an earlier run
    wrote stay for their owner to remove; see ``TableStore.remove_superseded``.)

    Returns ``run_id, day, rows_before, rows_deleted, rows_after, rewritten`` for every day
    there was; ``rows_after`` is counted in the stored result.
    """
    keys = staged_keys(run_rows(read_staging(store, policy.staging), run_id), policy.key).checkpoint()
    source = read_source(store, policy)
    hit = source.join(keys.select(F.col("row_key").alias(policy.key), F.lit(1).alias("_hit")), policy.key, "left")
    before = hit.groupBy(F.col(policy.day_col).alias("day")).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count("_hit").alias("rows_deleted")).checkpoint()
    days = [r["day"] for r in before.where("rows_deleted > 0").collect()]
    replace_days(store, policy, days, purge_rows(source, policy.key, keys).select(*source.columns))
    store.remove_superseded(policy.source)
    after = read_source(store, policy).groupBy(F.col(policy.day_col).alias("_day")).agg(F.count(F.lit(1)).alias("_after"))
    return before.join(after, F.col("day").eqNullSafe(F.col("_day")), "left").select(
        F.lit(run_id).alias("run_id"), "day", "rows_before", "rows_deleted", F.coalesce("_after", F.lit(0)).alias("rows_after"),
        (F.col("rows_deleted") > 0).alias("rewritten"))
