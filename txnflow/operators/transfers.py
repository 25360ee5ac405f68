"""Transfers between two accounts: what a client sends, which commit, and what
the accounts hold afterwards.

A transfer reads its source and target at ``read_ms`` and commits both new
balances at ``commit_ms``.  Repeated rows are redeliveries and count once;
self-transfers are dropped, as the client never sends them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.prefix import running
from txnflow.operators.validate import READ_TIME, Validation, validate
from txnflow.session import Materializer


def kept_transfers(transfers: DataFrame) -> DataFrame:
    """Distinct transfers whose source and target differ (compared exactly)."""
    return transfers.distinct().filter(F.col("source") != F.col("target"))


def transfer_transactions(kept: DataFrame) -> DataFrame:
    """Each transfer as a transaction that reads and writes its two keys."""
    return kept.select(
        "txn_id",
        "commit_ms",
        F.array(
            F.struct(F.col("source").alias("key"), F.col("read_ms").alias("at")),
            F.struct(F.col("target").alias("key"), F.col("read_ms").alias("at")),
        ).alias("reads"),
        F.array(F.struct(F.col("source").alias("key")), F.struct(F.col("target").alias("key"))).alias("writes"),
    )


def legs(kept: DataFrame, amount: str = "amount") -> DataFrame:
    """Two rows per transfer: the source debited and the target credited."""
    return kept.select(
        "txn_id",
        "commit_ms",
        F.inline(
            F.array(
                F.struct(F.col("source").alias("key"), (-F.col(amount)).alias("delta"), F.lit("source").alias("role")),
                F.struct(F.col("target").alias("key"), F.col(amount).alias("delta"), F.lit("target").alias("role")),
            )
        ),
    )


@dataclass
class Replay:
    outcome: DataFrame
    """txn_id, status, source_after, target_after: one row per kept transfer."""
    validation: Validation
    kept: DataFrame


def judge_transfers(transfers: DataFrame, **options) -> tuple[DataFrame, Validation]:
    """Kept transfers (written once, as every later stage reads them) and their verdicts."""
    kept = Materializer(transfers.sparkSession, "transfers")(kept_transfers(transfers))
    return kept, validate(transfer_transactions(kept), mode=READ_TIME, **options)


def replay_transfer_log(
    transfers: DataFrame,
    accounts: DataFrame | None = None,
    amount: str = "amount",
    **options,
) -> Replay:
    """Which transfers commit under optimistic validation, and the balance of source
    and target right after each accepted one (opening amount plus the running signed
    sum of accepted legs in commit order)."""
    kept, v = judge_transfers(transfers, **options)
    verdicts = v.verdicts.select("txn_id", "status")
    accepted = kept.join(verdicts.filter(F.col("status") == schemas.STATUS_OK), "txn_id", "left_semi")
    lg = running(
        legs(accepted, amount),
        "key",
        ["commit_ms", "txn_id"],
        "commit_ms",
        F.col("delta"),
        "moved",
    )
    if accounts is not None:
        opening = accounts.select("key", F.col("amount").alias("opening"))
        lg = lg.join(opening, "key", "left")
        after = F.coalesce(F.col("opening"), F.lit(0.0)) + F.col("moved")
    else:
        after = F.col("moved")
    per_txn = (
        lg.withColumn("after", after)
        .groupBy("txn_id")
        .agg(
            F.max(F.when(F.col("role") == "source", F.col("after"))).alias("source_after"),
            F.max(F.when(F.col("role") == "target", F.col("after"))).alias("target_after"),
        )
    )
    outcome = verdicts.join(per_txn, "txn_id", "left").select("txn_id", "status", "source_after", "target_after")
    return Replay(outcome=outcome, validation=v, kept=kept)


def write_replay(replay: Replay, path: str) -> DataFrame:
    """Write the verdicts to ``<path>/verdicts`` and what each account held after every
    accepted transfer to ``<path>/balances``; returns the outcome as stored."""
    spark = replay.outcome.sparkSession
    replay.outcome.write.parquet(f"{path}/verdicts")
    outcome = spark.read.parquet(f"{path}/verdicts")
    accepted = replay.kept.join(outcome.filter(F.col("status") == schemas.STATUS_OK), "txn_id")
    sides = [F.struct(F.col(s).alias("key"), F.col(f"{s}_after").alias("amount")) for s in ("source", "target")]
    balances = accepted.select("txn_id", F.col("commit_ms").alias("version"), F.inline(F.array(*sides)))
    balances.write.parquet(f"{path}/balances")
    return outcome


def settled_positions(transfers: DataFrame, amount: str = "amount") -> DataFrame:
    """key and the signed sum of all its transfer legs (map-side combined)."""
    return legs(kept_transfers(transfers), amount).groupBy("key").agg(F.sum("delta").alias("moved"))


def settle_transfer_balances(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances once every transfer has been retried until it committed: opening amount
    plus the signed sum of its legs, independent of order.  One row per key in
    ``accounts`` or in a kept transfer."""
    moved = settled_positions(transfers)
    return (
        accounts.select("key", F.col("amount").alias("opening"))
        .join(moved, "key", "full_outer")
        .select("key", (F.coalesce("opening", F.lit(0.0)) + F.coalesce("moved", F.lit(0.0))).alias("amount"))
    )


def audit_settled_conservation(transfers: DataFrame, accounts: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Opening and closing totals of a settlement and whether they agree within
    ``tolerance``; a failure means a leg was lost or doubled."""
    opening = accounts.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("opening_total"))
    closing = settle_transfer_balances(transfers, accounts).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("closing_total")
    )
    return (
        opening.crossJoin(closing)
        .withColumn("difference", F.col("closing_total") - F.col("opening_total"))
        .withColumn("balanced", F.abs(F.col("difference")) <= F.lit(tolerance))
    )


def transfer_writes(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The COMMIT each transfer's client would send: new absolute amounts of source and
    target from the values read in the snapshot (0.0 when absent).  No overdraft check."""
    kept = kept_transfers(transfers)
    src = accounts.select(F.col("key").alias("source"), F.col("amount").alias("source_read"))
    tgt = accounts.select(F.col("key").alias("target"), F.col("amount").alias("target_read"))
    return (
        kept.join(src, "source", "left")
        .join(tgt, "target", "left")
        .select(
            "txn_id",
            "source",
            "target",
            (F.coalesce("source_read", F.lit(0.0)) - F.col("amount")).alias("source_value"),
            (F.coalesce("target_read", F.lit(0.0)) + F.col("amount")).alias("target_value"),
            "read_ms",
            "commit_ms",
        )
    )


def requests_from_transfers(
    transfers: DataFrame, accounts: DataFrame, host: str = "client.transfers", port: int = 7000
) -> DataFrame:
    """A stand-in request log: per transfer, a READ of both accounts at ``read_ms`` and
    the COMMIT of both new balances at ``commit_ms``, each with its own request id."""
    tw = transfer_writes(transfers, accounts)
    read = tw.select(
        F.lit(1).cast("bigint").alias("uid"),
        F.concat(F.col("txn_id"), F.lit("/read")).alias("request_uid"),
        "txn_id",
        F.lit(schemas.READ).alias("type"),
        F.array("source", "target").alias("read_keys"),
        F.lit(None).cast("array<struct<key:string,value:double>>").alias("writes"),
        F.col("read_ms").alias("ts_ms"),
    )
    commit = tw.select(
        F.lit(2).cast("bigint").alias("uid"),
        F.concat(F.col("txn_id"), F.lit("/commit")).alias("request_uid"),
        "txn_id",
        F.lit(schemas.COMMIT).alias("type"),
        F.lit(None).cast("array<string>").alias("read_keys"),
        F.array(
            F.struct(F.col("source").alias("key"), F.col("source_value").alias("value")),
            F.struct(F.col("target").alias("key"), F.col("target_value").alias("value")),
        ).alias("writes"),
        F.col("commit_ms").alias("ts_ms"),
    )
    return (
        read.unionByName(commit)
        .withColumn("response_host", F.lit(host))
        .withColumn("response_port", F.lit(port))
        .select(*schemas.REQUEST_COLUMNS)
    )


def mint_retry_id(txn_id: str = "txn_id", attempt=2):
    """A deterministic id for a retry: the hash of the original id and attempt number."""
    if isinstance(attempt, int):
        att = F.lit(attempt)
    else:
        att = F.col(attempt) if isinstance(attempt, str) else attempt
    return F.concat(F.lit("retry-"), F.sha2(F.concat_ws("#", F.col(txn_id), att.cast("string")), 256))


def requeue_rejected(replay: Replay) -> DataFrame:
    """Every transfer that did not commit, as a fresh attempt under a new id; it keeps
    source, target and amount and must read again."""
    rejected = replay.outcome.filter(F.col("status") == schemas.STATUS_REJECTED).select("txn_id")
    return replay.kept.join(rejected, "txn_id", "left_semi").select(
        "txn_id", mint_retry_id().alias("new_txn_id"), "source", "target", "amount"
    )


def audit_coverage(replay: Replay, accounts: DataFrame) -> DataFrame:
    """What a replay exercised: transfers committed and rejected, keys ever written
    and keys known in total."""
    counts = replay.outcome.agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("status") == schemas.STATUS_OK).alias("committed"),
        F.count_if(F.col("status") == schemas.STATUS_REJECTED).alias("rejected"),
    )
    ok = replay.outcome.filter(F.col("status") == schemas.STATUS_OK).select("txn_id")
    touched = replay.kept.select("txn_id", F.explode(F.array("source", "target")).alias("key"))
    written = touched.join(ok, "txn_id", "left_semi").select("key").distinct().agg(
        F.count(F.lit(1)).alias("keys_written")
    )
    total = (
        touched.select("key").unionByName(accounts.select("key")).distinct().agg(F.count(F.lit(1)).alias("keys_total"))
    )
    return counts.crossJoin(written).crossJoin(total)


def key_contention_by_minute(replay: Replay) -> DataFrame:
    """Per key and minute of commit: transfers touching it, committed and rejected."""
    per = replay.kept.join(replay.outcome.select("txn_id", "status"), "txn_id").select(
        F.explode(F.array("source", "target")).alias("key"),
        (F.col("commit_ms") - F.pmod(F.col("commit_ms"), F.lit(60_000).cast("bigint"))).alias("minute_ms"),
        "status",
    )
    return per.groupBy("key", "minute_ms").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("status") == schemas.STATUS_OK).alias("committed"),
        F.count_if(F.col("status") == schemas.STATUS_REJECTED).alias("rejected"),
    )


def final_positions(replay: Replay, amount: str = "amount") -> DataFrame:
    """key, signed sum of its accepted legs and the latest commit time among them."""
    ok = replay.outcome.filter(F.col("status") == schemas.STATUS_OK).select("txn_id")
    accepted = replay.kept.join(ok, "txn_id", "left_semi")
    return (
        legs(accepted, amount)
        .groupBy("key")
        .agg(F.sum("delta").alias("moved"), F.max("commit_ms").alias("version"))
    )
