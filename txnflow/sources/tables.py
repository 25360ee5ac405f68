"""Readers for the stored tables, always with their declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    schema = schemas.TABLES[name]
    path = f"{base_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(schema).format(fmt).load(path)


def read_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seeded account store: key, amount, version and a null ``last_write``.

    Seeded values are not in the last-write index, so ``last_write`` starts null.
    """
    return read_table(spark, base_dir, "accounts").select(
        "key", "amount", "version", F.lit(None).cast("bigint").alias("last_write")
    )


def read_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "envelopes")


def read_applied_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "applied_writes")


def read_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transfers")


def read_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attempts")


def read_received_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "received_responses")


def read_raw_requests(spark: SparkSession, base_dir: str, name: str = "requests") -> DataFrame:
    return read_table(spark, base_dir, name)
