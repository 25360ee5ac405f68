"""Consistency audit of an account store: transfers must leave the total unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-4


def consistency_audit(accounts: DataFrame, expected: float = 0.0, tolerance: float = TOLERANCE) -> DataFrame:
    """Total of all balances and number of accounts, and whether the total is within
    ``tolerance`` of ``expected``.  Partial sums run on the executors; one row results."""
    return accounts.agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count(F.lit(1)).alias("row_count"),
    ).withColumn("balanced", F.abs(F.col("total_amount") - F.lit(expected)) <= F.lit(tolerance))
