"""What archive runs left out: unverified attempts, missed months and lost keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import YANGON, local_date
from tidemark.operators.run_results import flatten_run_results, invocations
from tidemark.operators.selection import with_rank


def retry_history(parts: DataFrame) -> DataFrame:
    """Per run: its export attempts, the first verified one and how many came needlessly after it.

    ``parts`` logs each part file of each attempt; of a part written again, the row with the
    greatest ``part_id`` counts.  An attempt is verified when all its parts are there and each read
    back as it was staged.  Returns ``run_id, attempts, verified_attempt, records, needless,
    last_written_at``.
    """
    last = parts.groupBy("run_id", "attempt", "part").agg(
        F.max_by(F.struct("part_count", "staged_records", "staged_digest", "read_records", "read_digest"), "part_id").alias("p"),
        F.max("written_at").alias("written_at"))
    same = (F.col("p.read_records") == F.col("p.staged_records")) & (F.col("p.read_digest") == F.col("p.staged_digest"))
    whole = F.max("p.part_count").over(Window.partitionBy("run_id", "attempt"))
    attempts = last.withColumn("whole", whole).groupBy("run_id", "attempt").agg(
        (F.bool_and(F.coalesce(same, F.lit(False)))
         & (F.count(F.when(F.col("part").between(1, F.col("whole")), 1)) == F.max("whole"))).alias("verified"),
        F.sum("p.staged_records").alias("records"), F.max("written_at").alias("written_at"))
    first = F.min(F.when(F.col("verified"), F.col("attempt"))).over(Window.partitionBy("run_id"))
    return attempts.withColumn("first", first).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("first").alias("verified_attempt"),
        F.max(F.when(F.col("attempt") == F.col("first"), F.col("records"))).alias("records"),
        F.count(F.when(F.col("attempt") > F.col("first"), 1)).alias("needless"), F.max("written_at").alias("last_written_at"))


def missed_months(run_results: DataFrame, tz: str = YANGON) -> DataFrame:
    """Per deployment and table, each month on the clock of ``tz`` without a successful run.

    Months count from the table's first result to the deployment's last invocation.  Returns
    ``deployment, table_name, month, failed_attempts, next_ok_at``; the last is the first success
    in a later month, null if there was none.
    """
    def month(instant):
        return F.trunc(local_date(instant, tz), "month")

    rows = flatten_run_results(run_results, keep_deployment=True).where("table_name is not null")
    keys = ["deployment", "table_name"]
    seen = rows.groupBy(*keys, month(F.col("invoked_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"), F.min(F.when(F.col("ok"), F.col("invoked_at"))).alias("ok_at"))
    ends = invocations(run_results).groupBy("deployment").agg(month(F.max("invoked_at")).alias("last"))
    months = seen.groupBy(*keys).agg(F.min("month").alias("first")).join(ends, "deployment").select(
        *keys, F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    later = Window.partitionBy(*keys).orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    every = months.join(seen, [*keys, "month"], "left").withColumn("next_ok_at", F.min("ok_at").over(later))
    return every.where("ok_at is null").select(*keys, F.date_format("month", "yyyy-MM").alias("month"),
                                               F.coalesce("attempts", F.lit(0)).alias("failed_attempts"), "next_ok_at")


def key_gaps(keys: DataFrame) -> DataFrame:
    """``first_id, last_id, missing``: the gaps between neighbouring values of ``row_key``.

    Keys are ranked in parallel, and each meets the next one by its rank.
    """
    ranked = with_rank(keys.where("row_key is not null").distinct(), "row_key")
    above = ranked.select(F.col("row_key").alias("_next"), (F.col("rank") - 1).alias("rank"))
    wide = [F.col(c).cast("decimal(20,0)") for c in ("_next", "row_key")]
    return (ranked.join(above, "rank").withColumn("missing", (wide[0] - wide[1] - 1).cast("decimal(20,0)")).where("missing > 0")
            .select((F.col("row_key") + 1).alias("first_id"), (F.col("_next") - 1).alias("last_id"), "missing"))
