"""Pairing requests with the responses clients received.

A client waits ``timeout_ms`` for the answer to a request; the first response with
the request's id inside that window is its match (the smaller status on equal
arrival).  Everything else the clients logged is an orphan: a response to an id
no request carried, a late one, or a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.columns import endpoint, non_empty
from txnflow.operators.metrics import snapshot_quantiles

DEFAULT_TIMEOUT_MS = 20_000


def sent_requests(requests: DataFrame) -> DataFrame:
    """READ and COMMIT requests that wanted a response: one row per (request_uid, sent_ms)."""
    return (
        requests.filter(non_empty("request_uid") & F.col("type").isin(schemas.READ, schemas.COMMIT))
        .groupBy("request_uid", F.col("ts_ms").alias("sent_ms"))
        .agg(F.min(endpoint()).alias("endpoint"))
    )


def match_responses(requests: DataFrame, received: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Each request with its first in-time response, or ``timed_out``.

    An equi-join on ``request_uid`` restricted to the arrival window; each id has only
    its own few responses, so the join is linear in the two tables."""
    return first_in_time(sent_requests(requests), received, timeout_ms)


def first_in_time(sent: DataFrame, received: DataFrame, timeout_ms: int) -> DataFrame:
    """Each row of ``sent_requests`` with the first response in its window, or ``timed_out``."""
    rcv = received.select(F.col("request_uid").alias("_uid"), "arrival_ms", "status")
    in_window = (
        (F.col("_uid") == F.col("request_uid"))
        & (F.col("arrival_ms") >= F.col("sent_ms"))
        & (F.col("arrival_ms") <= F.col("sent_ms") + F.lit(timeout_ms))
    )
    cand = sent.join(rcv, in_window, "left")
    best = cand.groupBy("request_uid", "sent_ms", "endpoint").agg(
        F.min(F.when(F.col("arrival_ms").isNotNull(), F.struct("arrival_ms", "status"))).alias("_m")
    )
    return best.select(
        "request_uid",
        "sent_ms",
        "endpoint",
        F.col("_m.arrival_ms").alias("response_ms"),
        F.col("_m.status").alias("status"),
        (F.col("_m.arrival_ms") - F.col("sent_ms")).alias("latency_ms"),
        F.col("_m").isNull().alias("timed_out"),
    )


def audit_client_verdicts(verdicts: DataFrame, matches: DataFrame) -> DataFrame:
    """Verdicts that the client was told wrongly, or not at all.

    ``verdicts`` has one row per COMMIT, ``matches`` is the result of ``match_responses``.  A
    ``false_accept`` was told 200 but is rejected, a ``false_reject`` the other way round, and an
    ``unconfirmed`` commit took effect without the client hearing of it, so it will be repeated.
    """
    told = matches.select("request_uid", F.col("sent_ms").alias("commit_ms"), F.col("status").alias("told"))
    rows = verdicts.filter(non_empty("request_uid")).join(told, ["request_uid", "commit_ms"], "left")
    ok = F.col("status") == schemas.STATUS_OK
    finding = (
        F.when(~ok & (F.col("told") == schemas.STATUS_OK), "false_accept")
        .when(ok & F.col("told").isNull(), "unconfirmed")
        .when(ok & (F.col("told") != schemas.STATUS_OK), "false_reject")
    )
    rows = rows.withColumn("finding", finding).filter(F.col("finding").isNotNull())
    return rows.select("txn_id", "uid", "request_uid", "commit_ms", "status", "reason", "told", "finding")


def orphan_responses(requests: DataFrame, received: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Received rows that matched no request, as ``unknown``, ``repeat`` or ``late``."""
    matches = match_responses(requests, received, timeout_ms)
    used = (
        matches.filter(~F.col("timed_out"))
        .select("request_uid", F.col("response_ms").alias("arrival_ms"), "status")
        .distinct()
        .withColumn("_used", F.lit(True))
    )
    copies = Window.partitionBy("request_uid", "arrival_ms", "status").orderBy("endpoint", "txn_id")
    rcv = received.withColumn("_copy", F.row_number().over(copies))
    tagged = rcv.join(used, ["request_uid", "arrival_ms", "status"], "left")
    orphans = tagged.filter(~(F.coalesce("_used", F.lit(False)) & (F.col("_copy") == 1))).drop("_used")
    windows = matches.select(
        "request_uid",
        F.col("sent_ms").alias("_sent"),
        (~F.col("timed_out")).alias("_matched"),
    )
    judged = orphans.join(windows, "request_uid", "left").groupBy(
        "request_uid", "endpoint", "status", "arrival_ms", "txn_id", "key_values", "_copy"
    ).agg(
        F.max(F.col("_sent").isNotNull()).alias("_known"),
        F.max(
            F.col("_matched")
            & (F.col("arrival_ms") >= F.col("_sent"))
            & (F.col("arrival_ms") <= F.col("_sent") + F.lit(timeout_ms))
        ).alias("_repeat"),
    )
    return judged.select(
        "request_uid",
        "endpoint",
        "status",
        "arrival_ms",
        F.when(~F.coalesce("_known", F.lit(False)), F.lit("unknown"))
        .when(F.coalesce("_repeat", F.lit(False)), F.lit("repeat"))
        .otherwise(F.lit("late"))
        .alias("kind"),
    )


def response_latency_by_endpoint(matches: DataFrame) -> DataFrame:
    """Per endpoint: requests, timeouts, and snapshot-rule p50 and p99 of matched latency."""
    counts = matches.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("timed_out")).alias("timeouts")
    )
    q = snapshot_quantiles(
        matches.filter(~F.col("timed_out")),
        ["endpoint"],
        "latency_ms",
        quantiles=(("latency_p50", 0.5), ("latency_p99", 0.99)),
    )
    return counts.join(q, "endpoint", "left").select("endpoint", "requests", "timeouts", "latency_p50", "latency_p99")
