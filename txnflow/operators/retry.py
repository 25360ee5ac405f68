"""Drive every transfer to success the way a client does: retry what was rejected.

Round 1 judges the recorded transfers.  Every transfer that was rejected is sent
again as a new attempt under a new transaction id; it reads afresh, so the whole
retry batch is moved in time to start after everything judged so far, keeping
each attempt's duration and the overlaps between retries.  The batch is judged
against the last-write index left by all accepted attempts.  The first retry in
commit order always passes, so every round commits at least one transfer and the
loop ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.operators.transfers import kept_transfers, mint_retry_id, transfer_transactions
from txnflow.operators.validate import READ_TIME, validate
from txnflow.session import Materializer, ensure_checkpoint_dir


def retry_until_committed(transfers: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """One row per attempt: transfer_id (the original txn_id), attempt, txn_id,
    read_ms, commit_ms and status; the last attempt of every transfer has 200.

    ``accounts`` is accepted for symmetry with the other transfer jobs; verdicts do
    not depend on balances."""
    del accounts
    spark = transfers.sparkSession
    ensure_checkpoint_dir(spark)
    keep = Materializer(spark, "retry")
    batch = kept_transfers(transfers).select(
        F.col("txn_id").alias("transfer_id"),
        F.lit(1).alias("attempt"),
        "txn_id",
        "source",
        "target",
        "read_ms",
        "commit_ms",
    )
    log: DataFrame | None = None
    accepted_writes: DataFrame | None = None
    while True:
        batch = keep(batch)
        if batch.limit(1).count() == 0:
            break
        v = validate(transfer_transactions(batch), mode=READ_TIME, initial_last_write=accepted_writes)
        judged = keep(batch.join(v.verdicts.select("txn_id", "status"), "txn_id"))
        log = judged if log is None else log.unionByName(judged)
        ok = judged.filter(F.col("status") == schemas.STATUS_OK)
        writes = ok.select(F.explode(F.array("source", "target")).alias("key"), F.col("commit_ms").alias("last_write"))
        accepted_writes = writes if accepted_writes is None else accepted_writes.unionByName(writes)
        accepted_writes = keep(accepted_writes.groupBy("key").agg(F.max("last_write").alias("last_write")))
        rejected = judged.filter(F.col("status") == schemas.STATUS_REJECTED)
        bounds = log.agg(F.max("commit_ms").alias("end")).crossJoin(
            rejected.agg(F.min("read_ms").alias("start"))
        )
        shift = (F.col("end") - F.col("start") + 1)
        batch = rejected.crossJoin(F.broadcast(bounds)).select(
            "transfer_id",
            (F.col("attempt") + 1).alias("attempt"),
            mint_retry_id("transfer_id", F.col("attempt") + 1).alias("txn_id"),
            "source",
            "target",
            (F.col("read_ms") + shift).alias("read_ms"),
            (F.col("commit_ms") + shift).alias("commit_ms"),
        )
    if log is None:
        return spark.createDataFrame(
            [], "transfer_id string, attempt int, txn_id string, read_ms bigint, commit_ms bigint, status int"
        )
    return log.select("transfer_id", F.col("attempt").cast("int"), "txn_id", "read_ms", "commit_ms", "status")
