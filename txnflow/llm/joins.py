"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_evenly(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which adaptive execution can split a hot key of ``left``.

    A side that was just aggregated by the join keys is already dealt out by them, and
    Spark then joins it in place, where it can't split partitions.  One more key, a copy
    of the first, makes it deal both sides anew.
    """
    key = F.col(on[0])
    return left.withColumn("_dealt", key).join(right.withColumn("_dealt", key), ["_dealt", *on], how).drop("_dealt")
