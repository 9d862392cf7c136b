"""Erasing accounts from everything that archive runs keep."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.accounts import count_values, payload_account, without_values
from tidemark.plans.archive import Policy, read_source
from tidemark.plans.archives import count_in_archives, erase_from_archives
from tidemark.sources.staging import PARTITION_BY, read_staging
from tidemark.sources.tables import TableStore


def erase_accounts(store: TableStore, account_ids: Iterable[int], places: Mapping[str, tuple[Policy, Iterable[str]]],
                   account_col: str = "account_id") -> DataFrame:
    """Remove every source row, staging row and archive record of the listed accounts.

    ``places`` maps a name for its archives to each policy and the folders of its archives.
    Tables get a version without the accounts, and older versions that this store wrote are
    deleted.  Only archives that hold one of the accounts are replaced.

    Returns ``account_id, place, removed, remaining`` for each account and place, also where
    nothing was found; ``remaining`` is counted in what is stored afterwards.
    """
    ids = sorted(set(account_ids))  # a list of accounts to erase is given by hand, so it is small
    accounts = store.spark.createDataFrame([(i,) for i in ids], "value bigint")
    report = store.spark.createDataFrame([], "account_id bigint, place string, removed bigint, remaining bigint")

    def add(place: str, removed: DataFrame, remaining: DataFrame) -> None:
        nonlocal report
        rows = (accounts.join(removed.toDF("value", "removed"), "value", "left").join(remaining.toDF("value", "remaining"), "value", "left")
                .fillna(0).select(F.col("value").alias("account_id"), F.lit(place).alias("place"), "removed", "remaining"))
        report = report.union(rows)

    def erase_rows(table: str, read, value: Column, partition_by: list[str] | None) -> None:
        removed = count_values(read(), value, accounts).checkpoint()
        store.write(table, without_values(read(), value, accounts), partition_by)
        store.remove_superseded(table)
        add(table, removed, count_values(read(), value, accounts))

    for name, (policy, archives) in places.items():
        archives = list(archives)
        erase_rows(policy.source, lambda: read_source(store, policy), F.col(account_col), [policy.day_col] if policy.day_col else None)
        erase_rows(policy.staging, lambda: read_staging(store, policy.staging), payload_account(account_col), PARTITION_BY)
        removed = erase_from_archives(store, archives, account_col, accounts)
        add(name, removed, count_in_archives(store, archives, account_col, accounts).groupBy("value").agg(F.sum("n")))
    return report.checkpoint()
