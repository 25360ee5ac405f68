"""The request log: quarantine of unusable rows, collapse of redelivered copies, clean read.

A row is unusable when its type is not one of READ, COMMIT and UNKNOWN, when its
payload contradicts its type, or when a key in its payload is null.  Such rows are
set aside with a reason rather than guessed at.  Redelivered rows are exact copies
(every column equal, null equal to null), so a plain ``distinct`` collapses them;
Spark compares arrays element by element, which keeps list order significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.sources.tables import read_raw_requests

BAD_TYPE = "bad_type"
PAYLOAD_MISMATCH = "payload_mismatch"
NULL_KEY = "null_key"


def invalid_reason(df: DataFrame) -> Column:
    """The first reason that makes a request row unusable, or null for a usable row."""
    t = F.col("type")
    rk = F.col("read_keys")
    wr = F.col("writes")
    bad_type = t.isNull() | ~t.isin(*schemas.REQUEST_TYPES)
    mismatch = (
        ((t == schemas.READ) & wr.isNotNull())
        | ((t == schemas.COMMIT) & rk.isNotNull())
        | ((t == schemas.UNKNOWN) & (rk.isNotNull() | wr.isNotNull()))
    )
    null_key = F.coalesce(F.exists(rk, lambda k: k.isNull()), F.lit(False)) | F.coalesce(
        F.exists(wr, lambda w: w["key"].isNull()), F.lit(False)
    )
    return (
        F.when(bad_type, F.lit(BAD_TYPE))
        .when(mismatch, F.lit(PAYLOAD_MISMATCH))
        .when(null_key, F.lit(NULL_KEY))
    )


def with_reason(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reason", invalid_reason(requests))


def quarantine_invalid_requests(requests: DataFrame) -> DataFrame:
    """Distinct unusable rows with the first reason that applies."""
    return (
        with_reason(requests.select(*schemas.REQUEST_COLUMNS))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Usable rows, each redelivered copy kept once; columns unchanged."""
    return (
        requests.select(*schemas.REQUEST_COLUMNS)
        .filter(invalid_reason(requests).isNull())
        .distinct()
    )


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request row with the number of copies that arrived."""
    return requests.groupBy(*schemas.REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def read_requests(spark: SparkSession, base_dir: str, name: str = "requests") -> DataFrame:
    """The clean request log ``name`` of ``base_dir``: declared schema, valid rows, no copies."""
    return clean_requests(read_raw_requests(spark, base_dir, name))


def write_quarantine(requests: DataFrame, path: str) -> None:
    """Write the unusable rows of a log with their reason to ``path`` (replacing it)."""
    quarantine_invalid_requests(requests).write.mode("overwrite").parquet(path)
