"""Streams over split input files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.plans import queries
from txnflow.plans import request_log as rl
from txnflow.sources import requests as sources
from txnflow.sources import tables
from txnflow.streaming import attempts as sa
from txnflow.streaming import pipeline as sp
from txnflow.streaming import requests as sr
from txnflow.streaming import responses as sr2
from txnflow.streaming import transactions as tx
from txnflow.session import ensure_checkpoint_dir, work_dir


def split_files(spark, base, table, schema, order_col, parts=4):
    """Write ``table`` as ``parts`` files cut by time, returning the folder and file list order."""
    folder = tempfile.mkdtemp(prefix=f"split-{table}-", dir="/tmp")
    df = spark.read.schema(schema).parquet(tables.table_path(base, table))
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    pieces = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= F.lit(edges[i + 1]))
        pieces.append(df.filter(cond))
    return folder, pieces


def feed(folder, piece, i):
    """Add one piece to the watched folder as a single new file."""
    staging = tempfile.mkdtemp(prefix="piece-", dir="/tmp")
    piece.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (name,) = [n for n in os.listdir(f"{staging}/out") if n.endswith(".parquet")]
    shutil.move(f"{staging}/out/{name}", f"{folder}/piece-{i:02d}.parquet")


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_request_stream_equals_clean_log(spark, data_dir):
    base = f"{data_dir}/odd"
    folder, pieces = split_files(spark, base, "requests", schemas.REQUESTS, "ts_ms")
    out = work_dir(spark, "t-stream-requests")
    for i, p in enumerate(pieces[:2]):
        feed(folder, p, i)
    sr.stream_requests(spark, folder, out, max_bytes_per_trigger=1)
    for i, p in enumerate(pieces[2:], start=2):
        feed(folder, p, i)
    run = sr.stream_requests(spark, folder, out, max_bytes_per_trigger=1)
    assert run.dropped_by_watermark == 0
    same(sr.clean_output(spark, out).drop("event_time"), queries.read_requests(spark, base))


def test_gather_stream_equals_batch_after_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    folder, pieces = split_files(spark, base, "requests", schemas.REQUESTS, "ts_ms", parts=3)
    out = work_dir(spark, "t-gather")
    feed(folder, pieces[0], 0)
    tx.gather_stream(spark, folder, out)
    feed(folder, pieces[1], 1)
    feed(folder, pieces[2], 2)
    run = tx.gather_stream(spark, folder, out, flush=True, max_bytes_per_trigger=1)
    state = json.loads(run.progress[-1].json)["stateOperators"][0]
    assert state["numRowsTotal"] <= 1, "only the heartbeat may stay in the state"
    late = spark.read.parquet(f"{out}/late_rows").agg(F.count("*"), F.sum("dropped_by_watermark")).first()
    assert tuple(late) == (2, 0)
    same(tx.gathered_output(spark, out), queries.gather_transactions(spark, base))


def test_dataflow_stream_equals_batch_after_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    folder, pieces = split_files(spark, base, "requests", schemas.REQUESTS, "ts_ms", parts=3)
    accounts = tables.read_accounts(spark, base)
    out = work_dir(spark, "t-dataflow")
    feed(folder, pieces[0], 0)
    feed(folder, pieces[1], 1)
    sp.process_request_stream(spark, folder, accounts, out, max_bytes_per_trigger=1)
    feed(folder, pieces[2], 2)
    run = sp.process_request_stream(spark, folder, accounts, out, flush=True)
    assert run.dropped_by_watermark == 0
    same(sp.verdicts_output(spark, out), queries.validate_request_log(spark, base))
    same(sp.store_output(spark, out, accounts), queries.process_request_log(spark, base))
    same(sp.responses_output(spark, out), queries.build_responses(spark, base))


def test_second_commit_long_after_the_first_is_a_duplicate(spark):
    # requests made up for the test
    minute = 60_000
    requests = [
        (1, "a", "h", 1, "t1", "READ", ["k"], None, 10 * minute),
        (2, "b", "h", 1, "t1", "COMMIT", None, [("k", 1.0)], 11 * minute),
        (3, "c", "h", 1, "t2", "COMMIT", None, [("j", 1.0)], 200 * minute),
        (4, "d", "h", 1, "t1", "COMMIT", None, [("k", 2.0)], 210 * minute),
    ]
    folder, out = tempfile.mkdtemp(prefix="second-commit-", dir="/tmp"), work_dir(spark, "t-second-commit")
    accounts = spark.createDataFrame([("k", 5.0, 1)], "key string, amount double, version long")
    for i, rows in enumerate([requests[:2], requests[2:3], requests[3:]]):
        feed(folder, spark.createDataFrame(rows, schemas.REQUESTS), i)
        sp.process_request_stream(spark, folder, accounts, out, flush=i == 2)
    got = {(r.request_uid, r.status, r.reason) for r in sp.verdicts_output(spark, out).collect()}
    assert got == {("b", 200, None), ("c", 412, "no_read"), ("d", 412, "duplicate_commit")}
    assert {r.key: r.amount for r in sp.store_output(spark, out, accounts).collect()} == {"k": 1.0}


def test_commit_long_after_its_reads(spark):
    # requests made up for the test: t1 commits 30 hours after its READ, t3 soon after
    hour = 3_600_000
    requests = [
        (1, "a", "h", 1, "t1", "READ", ["k"], None, hour),
        (2, "b", "h", 1, "t2", "READ", ["j"], None, 20 * hour),
        (3, "c", "h", 1, "t3", "READ", ["k"], None, 30 * hour),
        (4, "d", "h", 1, "t1", "COMMIT", None, [("k", 1.0)], 31 * hour),
        (5, "e", "h", 1, "t3", "COMMIT", None, [("k", 2.0)], 31 * hour + 1),
    ]
    clean = spark.createDataFrame(requests, schemas.REQUESTS)
    for ttl in (None, 2 * hour):
        folder, out = tempfile.mkdtemp(prefix="long-open-", dir="/tmp"), work_dir(spark, "t-long-open")
        for i, rows in enumerate([requests[:2], requests[2:3], requests[3:]]):
            feed(folder, spark.createDataFrame(rows, schemas.REQUESTS), i)
            sp.process_request_stream(spark, folder, None, out, flush=i == 2, ttl_ms=ttl)
        got = {(r.request_uid, r.status, r.reason) for r in sp.verdicts_output(spark, out).collect()}
        assert got == {(r.request_uid, r.status, r.reason) for r in rl.judge_request_log(clean, ttl_ms=ttl).rows.collect()}
        expired = {r.txn_id for r in spark.read.parquet(f"{out}/expired").collect()} if ttl else set()
        assert expired == ({"t1", "t2"} if ttl == 2 * hour else set())
        assert ("d", 412, "expired") in got if ttl == 2 * hour else ("d", 200, None) in got


def test_stream_with_ttl_equals_batch_after_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    folder, pieces = split_files(spark, base, "busy_requests", schemas.REQUESTS, "ts_ms", parts=4)
    for ttl in (3_600_000, 5_000):
        out = work_dir(spark, "t-ttl")
        for i, part in enumerate([pieces[:2], pieces[2:]]):
            if ttl == 3_600_000:
                for j, piece in enumerate(part):
                    feed(folder, piece, 2 * i + j)
            sp.process_request_stream(spark, folder, None, out, flush=i == 1, ttl_ms=ttl, max_bytes_per_trigger=1)
        clean = sources.read_requests(spark, base, "busy_requests")
        same(sp.verdicts_output(spark, out), rl.judge_request_log(clean, ttl_ms=ttl).rows.drop("assigned_txn_id"))


@pytest.mark.parametrize("first", ["requests", "received_responses"])
def test_matched_streams_equal_batch(spark, data_dir, first):
    base = f"{data_dir}/odd"
    tables_ = {"requests": (schemas.REQUESTS, "ts_ms"), "received_responses": (schemas.RECEIVED_RESPONSES, "arrival_ms")}
    cut = {name: split_files(spark, base, name, *how, parts=3) for name, how in tables_.items()}
    out = work_dir(spark, "t-matches")
    folders = [cut[name][0] for name in tables_]
    # one stream runs ahead of the other, which has an empty file first
    (other,) = set(tables_) - {first}
    feed(cut[other][0], cut[other][1][0].limit(0), 9)
    for i, piece in enumerate(cut[first][1][:2]):
        feed(cut[first][0], piece, i)
    assert sr2.match_responses_stream(spark, *folders, out, max_bytes_per_trigger=1).dropped_by_watermark == 0
    for i, piece in enumerate(cut[other][1]):
        feed(cut[other][0], piece, i)
    sr2.match_responses_stream(spark, *folders, out, max_bytes_per_trigger=1)
    feed(cut[first][0], cut[first][1][2], 2)
    run = sr2.match_responses_stream(spark, *folders, out, flush=True, max_bytes_per_trigger=1)
    assert run.dropped_by_watermark == 0
    assert json.loads(run.progress[-1].json)["stateOperators"][0]["numRowsTotal"] <= 1
    same(sr2.matches_output(spark, out), queries.match_responses(spark, base))


def test_latency_stream_holds_only_recent_transfers(spark):
    # attempts made up for the test: a transfer a minute, each delivered twice
    rows = [(f"t{i}", 1, i * 60_000, i * 60_000 + 7, 200) for i in range(60)]
    folder, out = tempfile.mkdtemp(prefix="latency-", dir="/tmp"), work_dir(spark, "t-held")
    feed(folder, spark.createDataFrame(rows * 2, schemas.ATTEMPTS), 0)
    run = sa.latency_stats_stream(spark, folder, out)
    assert json.loads(run.progress[-1].json)["stateOperators"][0]["numRowsTotal"] <= 10
    feed(folder, spark.createDataFrame(rows[-1:], schemas.ATTEMPTS), 1)
    sa.latency_stats_stream(spark, folder, out, flush=True)
    windows = sa.windows_output(spark, out, sa.LATENCY_SCHEMA).collect()
    assert len(windows) == 6 * 60 and {(w.transfers, w.latency_mean) for w in windows} == {(1, 7.0)}


def test_small_files_share_a_batch_up_to_the_bound(spark):
    # requests made up for the test: each transaction's READ and COMMIT lie in files of their own
    minute = 60_000
    folder = tempfile.mkdtemp(prefix="small-files-", dir="/tmp")
    for i in range(6):
        kind, payload = ("COMMIT", (None, [("k", 1.0)])) if i % 2 else ("READ", (["k"], None))
        feed(folder, spark.createDataFrame([(i, f"r{i}", "h", 1, f"t{i // 2}", kind, *payload, (i + 1) * minute)], schemas.REQUESTS), i)
    results = []
    for bound in (1, 1 << 20):
        out = work_dir(spark, "t-small-files")
        run = tx.gather_stream(spark, folder, out, flush=True, max_bytes_per_trigger=bound)
        with_rows = [p for p in run.progress if json.loads(p.json)["numInputRows"]]
        results.append((len(with_rows), sorted((r.txn_id, len(r.reads), r.late_reads) for r in tx.gathered_output(spark, out).collect())))
    gathered = [("t0", 1, 0), ("t1", 1, 0), ("t2", 1, 0)]
    assert results == [(7, gathered), (2, gathered)]


@pytest.mark.parametrize(
    "query",
    [
        "process_request_stream",
        "stream_requests",
        "latency_stats_stream",
        "throughput_stats_stream",
        "match_responses_stream",
        "with_event_time",
        "stream_responses",
        "stream_verdicts",
        "validate_stream_with_ttl",
    ],
)
def test_stream_opens_no_state_store(spark, data_dir, query):
    # each partition of a state store reports on all of them, and each batch opens every one
    getattr(queries, query)(spark, f"{data_dir}/sf0.001")
    checkpoint = f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/{query}-*/_checkpoint*"
    assert glob.glob(f"{checkpoint}/commits/0") and not glob.glob(f"{checkpoint}/state")


@pytest.mark.parametrize("answered, ttl, jobs", [(True, None, 47), (False, 3_600_000, 39), (False, None, 37)], ids=["responses", "expiry", "verdicts"])
def test_request_batch_takes_few_jobs(spark, answered, ttl, jobs):
    # what a batch releases is gathered once, and keys are looked through for hot ones once
    # requests made up for the test
    minute, requests = 60_000, []
    for i in range(40):
        requests.append((2 * i, f"r{i}", "h", 1, f"t{i}", "READ", [f"k{i % 7}"], None, (i + 1) * minute))
        requests.append((2 * i + 1, f"c{i}", "h", 1, f"t{i}", "COMMIT", None, [(f"k{i % 7}", 1.0)], (i + 1) * minute + 1))
    folder = tempfile.mkdtemp(prefix="few-jobs-", dir="/tmp")
    feed(folder, spark.createDataFrame(requests, schemas.REQUESTS), 0)
    accounts = spark.createDataFrame([("k1", 5.0, 1)], "key string, amount double, version long") if answered else None
    run = sp.process_request_stream(spark, folder, accounts, work_dir(spark, "t-jobs"), ttl_ms=ttl)
    (batch,) = [json.loads(p.json) for p in run.progress]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(batch["runId"])) <= jobs
