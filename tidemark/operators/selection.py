"""Choosing what expires: cutoff filter, key validity, batches.

A row expires when its time is strictly before the cutoff; a null time never
expires.  A key may only be staged or deleted when it is *valid*: not null,
and every row holding it is equal (exact repeats count once).  Validity is
decided exactly, by comparing whole rows, never by a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidemark.functions.cutoffs import DAY_MICROS, floor_div

ROW = "_row"


def _time_bound(df: DataFrame, time_col: str, cutoff: Column) -> Column:
    """The cutoff in the type of ``time_col``; NTZ times are read as UTC."""
    if isinstance(df.schema[time_col].dataType, TimestampNTZType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(cutoff),
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return cutoff


def expired(df: DataFrame, time_col: str, cutoff: Column) -> Column:
    """Predicate of expired rows (a null time never expires)."""
    return F.col(time_col) < _time_bound(df, time_col, cutoff)


def utc_day(df: DataFrame, time_col: str) -> Column:
    """The UTC date of a time, whatever the session's time zone; NTZ times are read as UTC."""
    if isinstance(df.schema[time_col].dataType, TimestampNTZType):
        return F.to_date(time_col)
    return _utc_date(F.col(time_col))


def _utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(instant), DAY_MICROS).cast("int"))


def select_expired(df: DataFrame, time_col: str, cutoff: Column, day_col: str | None = None) -> DataFrame:
    """Rows strictly older than the cutoff, repeats and null keys included.

    Of a table that is stored by ``day_col``, the UTC date of its time, only the
    days up to the cutoff's are read.
    """
    old = expired(df, time_col, cutoff)
    if day_col:
        old &= F.col(day_col) <= _utc_date(cutoff)
    return df.where(old)


def select_retained(df: DataFrame, time_col: str, cutoff: Column) -> DataFrame:
    """The complement of ``select_expired``: at or after the cutoff, or null."""
    return df.where(~F.coalesce(expired(df, time_col, cutoff), F.lit(False)))


def key_counts(df: DataFrame, key: str, time_col: str, cutoff: Column) -> DataFrame:
    """Per key, null included: ``_n`` rows, ``_old`` expired ones and ``_timeless`` ones."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(expired(df, time_col, cutoff), 1)).alias("_old"),
        F.count(F.when(F.col(time_col).isNull(), 1)).alias("_timeless"))


def compare_rows(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """For each of ``keys``, one of its rows as ``_row``, and whether all are ``_equal`` to it."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.join(keys.select(key), key, "left_semi").groupBy(key)
            .agg(F.min(row).alias(ROW), F.max(row).alias("_last"))
            .select(key, ROW, F.col(ROW).eqNullSafe(F.col("_last")).alias("_equal")))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df``.  Only those that share their key, or have none, are compared whole."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    with_key = df.where(F.col(key).isNotNull())
    single = with_key.join(repeated, key, "left_anti").select(*df.columns)
    shared = with_key.join(repeated, key, "left_semi").select(*df.columns)
    return single.unionByName(shared.unionByName(df.where(F.col(key).isNull())).distinct())


def valid_expired_rows(df: DataFrame, key: str, time_col: str, cutoff: Column, day_col: str | None = None) -> DataFrame:
    """One row per valid expired key, all columns, exact.

    Most keys have a single row and need no comparison, so rows are counted per
    key on the key and time alone.  Whole rows are compared only for keys that
    several rows hold, all of them expired: a key with rows on both sides of the
    cutoff cannot be valid, as its rows differ in time.
    """
    repeated = key_counts(df, key, time_col, cutoff).where(F.col(key).isNotNull() & (F.col("_n") > 1))
    old = select_expired(df, time_col, cutoff, day_col).where(F.col(key).isNotNull())
    single = old.join(repeated.select(key), key, "left_anti").select(*df.columns)
    compared = compare_rows(old, key, repeated.where(F.col("_n") == F.col("_old")))
    return single.unionByName(compared.where("_equal").select(f"{ROW}.*"))


def valid_expired_keys(df: DataFrame, key: str, time_col: str, cutoff: Column) -> DataFrame:
    """``row_key`` of every valid expired key."""
    return valid_expired_rows(df, key, time_col, cutoff).select(F.col(key).alias("row_key"))


def next_batch(keys: DataFrame, batch_size: int, key: str = "row_key") -> DataFrame:
    """The ``batch_size`` smallest keys, ascending (planned as a top-k)."""
    check_batch_size(batch_size)
    return keys.select(F.col(key).alias("row_key")).orderBy("row_key").limit(batch_size)


def check_batch_size(batch_size: int | None) -> None:
    if batch_size is not None and batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")


def with_rank(rows: DataFrame, by: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank``, each row's 1-based place in the order of ``by``, without a global window.

    Rows are range-partitioned and sorted within each partition; the position
    inside a partition comes from ``monotonically_increasing_id`` (consecutive
    within a partition), and each partition's offset from a running sum over
    the per-partition counts, a table with one row per partition.  The rows
    are checkpointed first so counting and numbering see the same ones.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(n, by).sortWithinPartitions(by)
               .withColumn("_id", F.monotonically_increasing_id()))
    ordered = ordered.select(
        *rows.columns,
        F.shiftright("_id", 33).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos")).checkpoint()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_part",
        (F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(*rows.columns, (F.col("_off") + F.col("_pos") + 1).alias("rank")))


def key_ranks(keys: DataFrame, key: str = "row_key", partitions: int | None = None) -> DataFrame:
    """``row_key, rank``: the ascending 1-based rank of each distinct key."""
    return with_rank(keys.select(F.col(key).alias("row_key")), "row_key", partitions)


def assign_batches(keys: DataFrame, n: int, key: str = "row_key") -> DataFrame:
    """Consecutive key-ordered batches of ``n``: ``batch = (rank - 1) div n``."""
    check_batch_size(n)
    ranked = key_ranks(keys, key)
    return ranked.select("row_key", floor_div(F.col("rank") - 1, n).alias("batch"))


def rows_for_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Full source rows whose key is in ``keys.row_key``, repeats included."""
    k = keys.select(F.col("row_key").alias(key)).distinct()
    return df.join(k, key, "left_semi")
