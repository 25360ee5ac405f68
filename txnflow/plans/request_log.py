"""The transaction dataflow over a stored request log.

clean log -> transaction ids -> gathered transactions -> verdicts (by read time)
-> accepted writes -> account store; READs are answered from the store as it was
just before each read, COMMITs with their verdict and echoed writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.columns import endpoint, non_empty
from txnflow.operators.requests import assign_txn_ids, gather_transactions
from txnflow.operators.store import apply_history
from txnflow.operators.validate import READ_TIME, Validation, validate
from txnflow.session import Materializer

DEFAULT_TTL_MS = 3_600_000


@dataclass
class LogVerdicts:
    rows: DataFrame
    """txn_id, uid, request_uid, commit_ms, status, reason: one row per COMMIT row."""
    gathered: DataFrame
    validation: Validation
    assigned: DataFrame


def _transactions(gathered: DataFrame, ttl_ms: int | None, lag_ms: int = 0) -> DataFrame:
    txns = gathered.select(
        "txn_id",
        "commit_ms",
        F.transform("reads", lambda r: F.struct(r["key"].alias("key"), (r["read_ms"] - lag_ms).alias("at"))).alias("reads"),
        "writes",
        (
            F.when(
                F.col("first_read_ms").isNotNull() & (F.col("commit_ms") - F.col("first_read_ms") > F.lit(ttl_ms)),
                F.lit(schemas.EXPIRED),
            )
            if ttl_ms is not None
            else F.lit(None).cast("string")
        ).alias("forced_reason"),
    )
    return txns


def judge_request_log(clean: DataFrame, ttl_ms: int | None = None, lag_ms: int = 0, **options) -> LogVerdicts:
    """Verdicts of every COMMIT row of a clean log, under backward validation by read time.

    The first COMMIT of a transaction (by ts_ms, uid) is judged; later ones are
    rejected as duplicates.  COMMITs that came without a transaction id have nothing
    read and are rejected with ``no_read``; their ``txn_id`` stays null.  With
    ``ttl_ms`` a transaction whose COMMIT comes more than that after its first READ
    is expired: rejected whole, without moving the last-write index.  ``lag_ms`` is how late
    the store publishes a write: a read only sees what was committed that long before it.
    """
    keep = Materializer(clean.sparkSession, "request-log")
    assigned = keep(assign_txn_ids(clean))
    gathered = keep(gather_transactions(assigned, with_first_read=ttl_ms is not None))
    v = validate(_transactions(gathered, ttl_ms, lag_ms), mode=READ_TIME, **options)
    judged = v.verdicts.join(
        gathered.select("txn_id", "commit_uid"), "txn_id"
    ).select("txn_id", F.col("commit_ms").alias("_c"), "commit_uid", F.col("status").alias("_s"), F.col("reason").alias("_r"))
    commits = assigned.filter(F.col("type") == schemas.COMMIT).select("txn_id", "uid", "request_uid", "ts_ms", "minted")
    counting = (F.col("ts_ms") == F.col("_c")) & (F.col("uid") == F.col("commit_uid"))
    rows = commits.join(judged, "txn_id", "left").select(
        F.when(~F.col("minted"), F.col("txn_id")).alias("txn_id"),
        "uid",
        "request_uid",
        F.col("ts_ms").alias("commit_ms"),
        F.when(counting, F.col("_s")).otherwise(F.lit(schemas.STATUS_REJECTED)).alias("status"),
        F.when(counting, F.col("_r")).otherwise(F.lit(schemas.DUPLICATE_COMMIT)).alias("reason"),
        F.col("txn_id").alias("assigned_txn_id"),
    )
    return LogVerdicts(rows=rows, gathered=gathered, validation=v, assigned=assigned)


def accepted_commits(lv: LogVerdicts) -> DataFrame:
    """Gathered transactions whose counting COMMIT was accepted; only they may write."""
    ok = lv.validation.verdicts.filter(F.col("status") == schemas.STATUS_OK).select("txn_id")
    return lv.gathered.join(ok, "txn_id", "left_semi").select("txn_id", "commit_ms", "writes")


def explode_writes(accepted: DataFrame) -> DataFrame:
    """The versioned history: one row per accepted transaction and written key, with the
    value at the key's last position and the commit time as version."""
    return accepted.select("txn_id", "commit_ms", F.inline("writes")).select(
        "key", F.col("value").alias("amount"), F.col("commit_ms").alias("version"), "txn_id"
    )


def rejection_reasons(rows: DataFrame) -> DataFrame:
    """Verdict rows counted by (status, reason), with each pair's share of all rows."""
    counts = rows.groupBy("status", F.coalesce("reason", F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("commits")
    )
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "status", "reason", "commits", (F.col("commits") / F.col("_total")).cast("double").alias("share")
    )


def conflicts_by_key(lv: LogVerdicts) -> DataFrame:
    """Per key: rejected transactions failing on it through a stale read, those failing
    on it only through a write, and accepted transactions writing it."""
    acc = lv.validation.accesses
    per_key = acc.groupBy("key").agg(
        F.count_if(F.col("read_bad")).alias("stale_reads"),
        F.count_if(F.col("write_bad") & ~F.col("read_bad")).alias("write_conflicts"),
        F.count_if(F.col("is_write") & F.col("accepted")).alias("accepted_writes"),
    )
    keys = (
        lv.gathered.select(
            F.explode(
                F.concat(F.transform("reads", lambda r: r["key"]), F.transform("writes", lambda w: w["key"]))
            ).alias("key")
        )
        .distinct()
    )
    return keys.join(per_key, "key", "left").select(
        "key",
        F.coalesce("stale_reads", F.lit(0)).cast("bigint").alias("stale_reads"),
        F.coalesce("write_conflicts", F.lit(0)).cast("bigint").alias("write_conflicts"),
        F.coalesce("accepted_writes", F.lit(0)).cast("bigint").alias("accepted_writes"),
    )


def write_skew_rejections(lv: LogVerdicts) -> DataFrame:
    """Stale-read rejections where no failing key is one the transaction writes."""
    acc = lv.validation.accesses
    failing = acc.filter(F.col("read_bad"))
    skew_txns = failing.groupBy("txn_id").agg(F.max("is_write").alias("_w")).filter(~F.col("_w")).select("txn_id")
    return failing.join(skew_txns, "txn_id", "left_semi").select(
        "txn_id", "commit_ms", "key", F.col("read_at").alias("read_ms"), F.col("last_write").alias("last_write_ms")
    )


def history_of(lv: LogVerdicts) -> DataFrame:
    return explode_writes(accepted_commits(lv))


def store_after(lv: LogVerdicts, accounts: DataFrame) -> DataFrame:
    """The account store after the log's accepted writes."""
    return apply_history(accounts, history_of(lv))


def account_changes(lv: LogVerdicts, accounts: DataFrame) -> DataFrame:
    """Opening and closing amount and number of accepted writes of each changed key."""
    hist = history_of(lv)
    per_key = hist.groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("version").alias("first_write_ms"),
        F.max("version").alias("last_write_ms"),
        F.max(F.struct("version", "amount")).alias("_last"),
    )
    opening = accounts.select("key", F.col("amount").alias("amount_before"))
    return per_key.join(opening, "key", "left").select(
        "key", "amount_before", F.col("_last.amount").alias("amount_after"), "writes", "first_write_ms", "last_write_ms"
    )


def merge_requests(lv: LogVerdicts, accounts: DataFrame) -> DataFrame:
    """The validator's input; see ``merged_requests``."""
    return merged_requests(lv, accounts).drop("endpoint")


def merged_requests(lv: LogVerdicts, accounts: DataFrame) -> DataFrame:
    """The validator's input: every request with its key/value/version list.  A READ
    holds, per key in order, what the store held just before the read (the snapshot
    row or the latest accepted write committed before it; ``(0.0, ABSENT)`` when
    neither exists); a COMMIT holds its writes with version 0; UNKNOWN an empty list.
    """
    assigned = lv.assigned
    reads = assigned.filter(F.col("type") == schemas.READ).withColumn(
        "_rid", F.sha2(F.to_json(F.struct(*[F.col(c) for c in schemas.REQUEST_COLUMNS])), 256)
    )
    per_read = answer_reads(reads, history_of(lv), accounts)
    read_rows = reads.join(per_read, "_rid", "left").select(
        "txn_id",
        "request_uid",
        "uid",
        "type",
        "ts_ms",
        endpoint().alias("endpoint"),
        F.coalesce(
            F.transform("_kv", lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"), e["ts"].alias("ts"))),
            F.array().cast("array<struct<key:string,value:double,ts:bigint>>"),
        ).alias("key_values"),
    )
    others = assigned.filter(F.col("type") != schemas.READ).select(
        "txn_id",
        "request_uid",
        "uid",
        "type",
        "ts_ms",
        endpoint().alias("endpoint"),
        F.coalesce(
            F.transform(
                "writes",
                lambda w: F.struct(
                    w["key"].alias("key"), w["value"].alias("value"), F.lit(0).cast("bigint").alias("ts")
                ),
            ),
            F.array().cast("array<struct<key:string,value:double,ts:bigint>>"),
        ).alias("key_values"),
    )
    return read_rows.unionByName(others)


def answer_reads(reads: DataFrame, history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Values read by each READ (``_rid``, ``ts_ms``, ``read_keys``), as ``(_rid, _kv)``
    with ``_kv`` the sorted list of (pos, key, value, ts): per key, the latest of its
    snapshot row and the accepted writes (``history``: key, amount, version)
    committed before the read; ``(0.0, ABSENT)`` when neither exists.  An as-of join
    done as one ordered pass per key over reads and writes united."""
    from txnflow.functions.prefix import latest_before

    exploded = reads.select("_rid", "ts_ms", F.posexplode("read_keys").alias("pos", "key"))
    q = exploded.select(
        "_rid",
        "pos",
        "key",
        F.col("ts_ms").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("struct<version:bigint,amount:double>").alias("_cand"),
    )
    c = history.select(
        F.lit(None).cast("string").alias("_rid"),
        F.lit(None).cast("int").alias("pos"),
        "key",
        F.col("version").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct("version", "amount").alias("_cand"),
    )
    seen = latest_before(q.unionByName(c), "key", "_t", "_kind", F.col("_cand"), "_best").filter(
        F.col("_kind") == 0
    )
    snap = accounts.select("key", F.struct(F.col("version"), F.col("amount")).alias("_snap"))
    resolved = seen.join(snap, "key", "left").select("_rid", "pos", "key", F.greatest("_best", "_snap").alias("_v"))
    return resolved.groupBy("_rid").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("pos"),
                    F.col("key"),
                    F.coalesce(F.col("_v.amount"), F.lit(0.0)).alias("value"),
                    F.coalesce(F.col("_v.version"), F.lit(schemas.ABSENT).cast("bigint")).alias("ts"),
                )
            )
        ).alias("_kv")
    )


def build_responses(lv: LogVerdicts, merged: DataFrame) -> DataFrame:
    """The answer to every request that wants one (non-empty ``request_uid``): READs get
    status 0 and the values read, without versions; COMMITs their verdict and their
    writes as sent; UNKNOWN requests get nothing.  ``merged`` is ``merged_requests``."""
    kv_type = "array<struct<key:string,value:double>>"
    read_resp = merged.filter((F.col("type") == schemas.READ) & non_empty("request_uid")).select(
        "endpoint",
        "request_uid",
        "txn_id",
        F.lit(schemas.STATUS_NONE).alias("status"),
        F.transform("key_values", lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
        .cast(kv_type)
        .alias("key_values"),
    )
    verdict_rows = lv.rows.select(
        F.col("assigned_txn_id").alias("txn_id"), "uid", "request_uid", F.col("commit_ms").alias("ts_ms"), "status"
    ).distinct()
    commits = lv.assigned.filter((F.col("type") == schemas.COMMIT) & non_empty("request_uid")).select(
        "txn_id", "request_uid", "uid", "ts_ms", endpoint().alias("endpoint"), "writes"
    )
    commit_resp = commits.join(verdict_rows, ["txn_id", "request_uid", "uid", "ts_ms"], "left").select(
        "endpoint",
        "request_uid",
        "txn_id",
        "status",
        F.coalesce(F.col("writes"), F.array().cast(kv_type)).alias("key_values"),
    )
    return read_resp.unionByName(commit_resp)


def write_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write responses in one folder per endpoint, replacing what a previous run wrote; returns
    the count per endpoint.

    Adaptive execution splits an endpoint with very many responses over several files."""
    responses.hint("rebalance", "endpoint").write.mode("overwrite").partitionBy("endpoint").parquet(path)
    written = responses.sparkSession.read.schema(responses.schema).parquet(path)
    return written.groupBy("endpoint").agg(F.count(F.lit(1)).alias("responses"))
