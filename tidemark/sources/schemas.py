"""Declared schemas of the tables the retention job reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(),
          "timestamp": TimestampType(), "double": DoubleType(), "boolean": BooleanType(),
          "decimal": DecimalType(20, 2), "array<string>": ArrayType(StringType())}

DEVICE = StructType([StructField("os", StringType()), StructField("app_version", StringType())])

RESULT_ELEMENT_TYPE = StructType([
    StructField("ok", BooleanType()), StructField("table", StringType()),
    StructField("moved", LongType()), StructField("skipped", BooleanType()),
    StructField("cutoff", StringType()), StructField("file_url", StringType()),
    StructField("folder_url", StringType()), StructField("error", StringType()),
    StructField("run_id", StringType()), StructField("staged", LongType())])


def _schema(spec: str, **nested: DataType) -> StructType:
    """A schema from ``name type, ...``; complex types are passed by name."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, nested.get(name) or _TYPES[kind]))
    return StructType(fields)

PAYMENT_TXNS = _schema(
    "id bigint, created_at timestamp, account_id bigint, updated_at timestamp, "
    "counterparty_id bigint, txn_type string, status string, amount decimal, "
    "fee double, currency string, channel string, reference string, note string, "
    "metadata string, tags array<string>, device struct, "
    "ingested_at timestamp", device=DEVICE)

CHARGE_REQUESTS = _schema(
    "id bigint, requested_at timestamp, account_id bigint, merchant_code string, "
    "amount decimal, currency string, method string, status string, "
    "provider_ref string, decided_at timestamp, attempt int, error_code string, "
    "callback string, ingested_at timestamp")

STAGING = _schema(
    "stage_id bigint, run_id string, payload string, staged_at timestamp")

RUN_RESULTS = _schema(
    "invocation_id string, deployment string, invoked_at timestamp, "
    "months_setting string, days_setting string, force_setting string, "
    "executed boolean, reason string, cutoff string, cutoff_months double, "
    "cutoff_days double, forced_run boolean, results array",
    results=ArrayType(RESULT_ELEMENT_TYPE))

POLICIES = _schema(
    "policy_name string, source_table string, key_column string, time_column string, "
    "staging_table string, destination string, months_setting string, batch_size int")

ARCHIVE_PARTS = _schema(
    "part_id bigint, run_id string, attempt int, part int, part_count int, written_at timestamp, "
    "staged_records bigint, staged_digest string, read_at timestamp, read_records bigint, read_digest string")

RUN_LOG = _schema(
    "invocation_id string, position int, invoked_at timestamp, table_name string, "
    "run_id string, ok boolean, staged bigint, moved bigint, skipped boolean, "
    "cutoff timestamp, cutoff_months double, cutoff_days double, forced_run boolean, "
    "archive_path string, error string")

TABLE_RESULT = _schema(
    "table_name string, run_id string, ok boolean, staged bigint, moved bigint, "
    "skipped boolean, cutoff timestamp, cutoff_months int, cutoff_days int, "
    "archive_name string, error string")

# Declared schema, key column and time column of each known source table.
SOURCES = {
    "payment_txns": (PAYMENT_TXNS, "id", "created_at"),
    "charge_requests": (CHARGE_REQUESTS, "id", "requested_at"),
}

# Staging table of each known source table, and the source of each staging table.
STAGING_OF = {"payment_txns": "txn_staging", "charge_requests": "charge_staging"}
SOURCE_OF = {v: k for k, v in STAGING_OF.items()}
