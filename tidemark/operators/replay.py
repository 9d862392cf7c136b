"""What monthly runs would have moved and left under another retention period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import month_cutoff

#: Monthly runs take place this long after the last day of a month begins in UTC.
RUN_SECONDS = 17 * 3600 + 35 * 60


def _month(day: Column) -> Column:
    """A month as a number, the next one being one more."""
    return F.year(day) * 12 + F.month(day) - 1


def _utc_month(instant: Column) -> Column:
    return _month(F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int")))


def _run_at(month: Column) -> Column:
    """The instant of a month's run."""
    last = F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))
    return F.timestamp_seconds(F.unix_date(last) * F.lit(86400) + F.lit(RUN_SECONDS))


def replay_monthly_runs(source: DataFrame, time_col: str, arrived_col: str, months: list[int]) -> DataFrame:
    """Replay the monthly run under each retention period, from the month of the first arrival to that of the last.

    A row moves with the first run that takes place once it has arrived and has it before its
    cutoff.  Rows are counted by month of arrival and of expiry, and only these counts meet the
    runs.  Returns ``months, as_of, cutoff, moved, kept``.
    """
    arrived, time = F.col(arrived_col), F.col(time_col)
    # A row that arrives after a month's run belongs to the next one, and the cutoff is at 17:30 UTC on a first day.
    first_run = _utc_month(arrived) + (arrived > _run_at(_utc_month(arrived))).cast("int")
    expires = _utc_month(time - F.expr("interval 17 hours 30 minutes"))
    counts = source.groupBy(first_run.alias("arrives"), expires.alias("expires"), _utc_month(arrived).alias("month")).agg(
        F.count(F.lit(1)).alias("rows")).where("month is not null").checkpoint()
    runs = counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("run"))
    periods = F.explode(F.array(*[F.lit(m) for m in months])).alias("months")
    events = counts.select("*", periods)
    arriving = events.groupBy("months", F.col("arrives").alias("run")).agg(F.sum("rows").alias("came"))
    moving = events.where("expires is not null").groupBy("months", F.greatest(F.col("arrives"), F.col("expires") + F.col("months")).alias("run")).agg(
        F.sum("rows").alias("moved"))
    so_far = Window.partitionBy("months").orderBy("run")
    every = runs.select("run", periods).join(arriving, ["months", "run"], "left").join(moving, ["months", "run"], "left").fillna(0)
    as_of = _run_at(F.col("run"))
    return every.select("months", as_of.alias("as_of"), month_cutoff(as_of, F.col("months")).alias("cutoff"), "moved",
                        (F.sum("came").over(so_far) - F.sum("moved").over(so_far)).alias("kept"))
