"""Named jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns a
DataFrame.  ``base_dir`` holds one ``<table>.parquet`` per table.

Jobs that write tables put them in a fresh folder below the session's checkpoint
root (``spark.checkpoint.dir``), and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators import requests as rq
from txnflow.operators import store
from txnflow.operators import transfers as tr
from txnflow.operators.validate import VERSION, validate_alone
from txnflow.plans import request_log as rl
from txnflow.session import work_dir
from txnflow.sources import requests as src
from txnflow.sources import tables

# Defaults of the parameterised jobs.
AS_OF_MS = 1772409600000 + 3 * 3_600_000  # three hours into the traffic
TIMEOUT_MS = 20_000
PUBLISH_LAG_MS = 100
FAULTY_CLIENT = "gw.ledger.example:7443"


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_requests(spark, base_dir)


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_accounts(spark, base_dir)


# -- sources ---------------------------------------------------------------


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean request log; rows that can't be used are written aside with their reason."""
    src.write_quarantine(tables.read_raw_requests(spark, base_dir), work_dir(spark, "quarantine"))
    return _clean(spark, base_dir)


def _accounts_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account store laid out by key, for jobs that look up one batch after another."""
    path = work_dir(spark, "accounts_by_key")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    return store.save_by_key(_accounts(spark, base_dir), table, path)


def read_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _accounts(spark, base_dir)


def quarantine_invalid_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.quarantine_invalid_requests(tables.read_raw_requests(spark, base_dir))


def dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.dedupe_requests(tables.read_raw_requests(spark, base_dir))


# -- request operators -----------------------------------------------------


def assign_txn_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.assign_txn_ids(_clean(spark, base_dir))


def normalize_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.normalize_requests(rq.assign_txn_ids(_clean(spark, base_dir)))


def route_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.route_requests(_clean(spark, base_dir))


def gather_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.gather_transactions(rq.assign_txn_ids(_clean(spark, base_dir)))


def require_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.require_reads(gather_transactions(spark, base_dir))


def late_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.late_reads(_clean(spark, base_dir))


def abandoned_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.abandoned_transactions(_clean(spark, base_dir))


def duplicate_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.duplicate_commits(_clean(spark, base_dir))


def resolve_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = rq.normalize_requests(rq.assign_txn_ids(_clean(spark, base_dir))).filter(~F.col("is_write"))
    return store.resolve_reads(acc, _accounts(spark, base_dir))


def resolve_reads_asof(spark: SparkSession, base_dir: str, lag_ms: int = 0) -> DataFrame:
    acc = rq.normalize_requests(rq.assign_txn_ids(_clean(spark, base_dir))).filter(~F.col("is_write"))
    return store.resolve_reads_asof(
        acc, _accounts(spark, base_dir), tables.read_applied_writes(spark, base_dir), lag_ms=lag_ms
    )


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.distinct_keys(_clean(spark, base_dir), tables.read_table(spark, base_dir, "accounts"))


# -- verdicts of the request log ---------------------------------------------


def _judged(spark: SparkSession, base_dir: str, ttl_ms: int | None = None) -> rl.LogVerdicts:
    return rl.judge_request_log(_clean(spark, base_dir), ttl_ms=ttl_ms)


def _verdict_rows(lv: rl.LogVerdicts) -> DataFrame:
    return lv.rows.drop("assigned_txn_id")


def validate_request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _verdict_rows(_judged(spark, base_dir))


def validate_with_ttl(spark: SparkSession, base_dir: str, ttl_ms: int = rl.DEFAULT_TTL_MS) -> DataFrame:
    return _verdict_rows(_judged(spark, base_dir, ttl_ms=ttl_ms))


def validate_request_log_lagged(spark: SparkSession, base_dir: str, lag_ms: int = PUBLISH_LAG_MS) -> DataFrame:
    """Verdicts of a busy log when the store publishes writes ``lag_ms`` after their commit."""
    return _verdict_rows(rl.judge_request_log(src.read_requests(spark, base_dir, "busy_requests"), lag_ms=lag_ms))


def accepted_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.accepted_commits(_judged(spark, base_dir))


def explode_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.history_of(_judged(spark, base_dir))


def rejection_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.rejection_reasons(_judged(spark, base_dir).rows)


def conflicts_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.conflicts_by_key(_judged(spark, base_dir))


def write_skew_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.write_skew_rejections(_judged(spark, base_dir))


def account_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.account_changes(_judged(spark, base_dir), _accounts(spark, base_dir))


def merge_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.merge_requests(_judged(spark, base_dir), _accounts(spark, base_dir))


def build_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    lv = _judged(spark, base_dir)
    return rl.build_responses(lv, rl.merged_requests(lv, _accounts(spark, base_dir)))


def write_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of responses written for each endpoint, below ``out_dir`` or a new folder."""
    lv = _judged(spark, base_dir)
    responses = rl.build_responses(lv, rl.merged_requests(lv, _accounts(spark, base_dir)))
    return rl.write_responses(responses, out_dir or work_dir(spark, "responses"))


def undo_client_commits(spark: SparkSession, base_dir: str, endpoint: str = FAULTY_CLIENT) -> DataFrame:
    """Accounts that go back to an earlier balance when the commits of one client are undone.

    The undone transactions and the restored account store are written to storage."""
    from txnflow.plans.undo import undo_client_commits as undo

    found = undo(_judged(spark, base_dir), _accounts(spark, base_dir), endpoint)
    out = work_dir(spark, "undo_client_commits")
    found.transactions.write.parquet(f"{out}/undone")
    found.accounts.write.parquet(f"{out}/accounts")
    return found.keys


def process_request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.plans.pipeline import run_request_log

    return run_request_log(spark, base_dir, work_dir(spark, "process_request_log")).accounts


# -- the store's write log -------------------------------------------------


def last_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.last_writes(tables.read_applied_writes(spark, base_dir))


def audit_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.audit_versions(tables.read_applied_writes(spark, base_dir))


def apply_write_log(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "accounts")
    result = store.apply_write_log(_accounts(spark, base_dir), tables.read_applied_writes(spark, base_dir))
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def compact_write_log(spark: SparkSession, base_dir: str, keep_ms: int = store.DEFAULT_KEEP_MS) -> DataFrame:
    """The store's write log without writes that no read of the last hour can see."""
    out = work_dir(spark, "compact_write_log")
    store.compact_write_log(tables.read_applied_writes(spark, base_dir), keep_ms).write.parquet(out)
    return spark.read.parquet(out)


def trace_total_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions that changed the total of all balances, which transfers never do."""
    return store.trace_total_drift(tables.read_table(spark, base_dir, "accounts"), tables.read_applied_writes(spark, base_dir))


def account_balances_asof(spark: SparkSession, base_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    return store.account_balances_asof(
        tables.read_table(spark, base_dir, "accounts"), tables.read_applied_writes(spark, base_dir), as_of_ms
    )


def consistency_audit(spark: SparkSession, base_dir: str, expected: float = 0.0) -> DataFrame:
    from txnflow.operators.audit import consistency_audit as audit

    return audit(tables.read_table(spark, base_dir, "accounts"), expected)


# -- envelopes (reads with recorded versions) ---------------------------------


# -- transfers -------------------------------------------------------------


def _replay(spark: SparkSession, base_dir: str) -> tr.Replay:
    return tr.replay_transfer_log(tables.read_transfers(spark, base_dir), _accounts(spark, base_dir))


def replay_transfer_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every transfer and the balances right after it, as written to storage."""
    return tr.write_replay(_replay(spark, base_dir), work_dir(spark, "replay"))


def transfer_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.transfer_writes(tables.read_transfers(spark, base_dir), _accounts(spark, base_dir)).drop(
        "read_ms", "commit_ms"
    )


def requests_from_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.requests_from_transfers(tables.read_transfers(spark, base_dir), _accounts(spark, base_dir))


def requeue_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.requeue_rejected(_replay(spark, base_dir))


def settle_transfer_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.settle_transfer_balances(tables.read_transfers(spark, base_dir), _accounts(spark, base_dir))


def audit_settled_conservation(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.audit_settled_conservation(tables.read_transfers(spark, base_dir), _accounts(spark, base_dir))


def audit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.audit_coverage(_replay(spark, base_dir), _accounts(spark, base_dir))


def key_contention_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.key_contention_by_minute(_replay(spark, base_dir))


def conflict_components(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.operators.components import conflict_components as cc

    return cc(tables.read_transfers(spark, base_dir))


def retry_until_committed(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.operators.retry import retry_until_committed as retry

    return retry(tables.read_transfers(spark, base_dir), _accounts(spark, base_dir))


# -- attempts and load figures ----------------------------------------------


# -- responses as the clients received them ----------------------------------


def match_responses(spark: SparkSession, base_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    from txnflow.operators.responses import match_responses as match

    return match(_clean(spark, base_dir), tables.read_received_responses(spark, base_dir), timeout_ms)


def audit_client_verdicts(spark: SparkSession, base_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """COMMITs whose client was told something else than the commit rule decides, or nothing."""
    from txnflow.operators.responses import audit_client_verdicts as audit

    return audit(validate_request_log(spark, base_dir), match_responses(spark, base_dir, timeout_ms))


def orphan_responses(spark: SparkSession, base_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    from txnflow.operators.responses import orphan_responses as orphans

    return orphans(_clean(spark, base_dir), tables.read_received_responses(spark, base_dir), timeout_ms)


def response_latency_by_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.operators.responses import response_latency_by_endpoint as by_endpoint

    return by_endpoint(match_responses(spark, base_dir))


# -- streams (run to the end of the stored input, then read back) --------------


def stream_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.streaming import requests as sr

    out = work_dir(spark, "stream_requests")
    sr.stream_requests(spark, tables.table_path(base_dir, "requests"), out)
    return sr.clean_output(spark, out).drop("event_time")


def with_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.streaming import requests as sr

    out = work_dir(spark, "with_event_time")
    sr.stream_requests(spark, tables.table_path(base_dir, "requests"), out)
    return sr.clean_output(spark, out).select("uid", "request_uid", "txn_id", "type", "ts_ms", "event_time")


def gather_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.streaming import transactions as tx

    out = work_dir(spark, "gather_stream")
    tx.gather_stream(spark, tables.table_path(base_dir, "requests"), out, flush=True)
    return tx.gathered_output(spark, out)


def throughput_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.streaming import attempts as sa

    out = work_dir(spark, "throughput_stats_stream")
    sa.throughput_stats_stream(spark, tables.table_path(base_dir, "attempts"), out, flush=True)
    return sa.windows_output(spark, out, sa.THROUGHPUT_SCHEMA)


def latency_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.streaming import attempts as sa

    out = work_dir(spark, "latency_stats_stream")
    sa.latency_stats_stream(spark, tables.table_path(base_dir, "attempts"), out, flush=True)
    return sa.windows_output(spark, out, sa.LATENCY_SCHEMA)


def process_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnflow.streaming import pipeline as sp

    out = work_dir(spark, "process_request_stream")
    accounts = _accounts_by_key(spark, base_dir)
    sp.process_request_stream(spark, tables.table_path(base_dir, "requests"), accounts, out, flush=True)
    return sp.store_output(spark, out, accounts)


def stream_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The responses that the request stream stored by the end of its input."""
    from txnflow.streaming import pipeline as sp

    out = work_dir(spark, "stream_responses")
    sp.process_request_stream(
        spark, tables.table_path(base_dir, "requests"), _accounts_by_key(spark, base_dir), out, flush=True
    )
    return sp.responses_output(spark, out)


def validate_stream_with_ttl(spark: SparkSession, base_dir: str, ttl_ms: int = rl.DEFAULT_TTL_MS) -> DataFrame:
    """Verdicts of a busy request stream that gives up transactions left open for ``ttl_ms``."""
    from txnflow.streaming import pipeline as sp

    out = work_dir(spark, "validate_stream_with_ttl")
    sp.process_request_stream(spark, tables.table_path(base_dir, "busy_requests"), None, out, flush=True, ttl_ms=ttl_ms)
    return sp.verdicts_output(spark, out)


def match_responses_stream(spark: SparkSession, base_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Requests and responses, read as streams and paired as ``match_responses`` does."""
    from txnflow.streaming import responses as rs

    out = work_dir(spark, "match_responses_stream")
    sources = [tables.table_path(base_dir, name) for name in ("requests", "received_responses")]
    rs.match_responses_stream(spark, *sources, out, timeout_ms=timeout_ms, flush=True)
    return rs.matches_output(spark, out)


def stream_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdicts that the request stream stored by the end of its input."""
    from txnflow.streaming import pipeline as sp

    out = work_dir(spark, "stream_verdicts")
    sp.process_request_stream(
        spark, tables.table_path(base_dir, "requests"), _accounts_by_key(spark, base_dir), out, flush=True
    )
    return sp.verdicts_output(spark, out)
