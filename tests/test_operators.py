"""Operators on small inputs built here, checked against worked values or brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.operators import store
from txnflow.operators import requests as rq
from txnflow.operators.components import conflict_components
from txnflow.operators.retry import retry_until_committed
from txnflow.operators.transfers import replay_transfer_log
from txnflow.plans import queries
from txnflow.plans import request_log as rl
from txnflow.plans.pipeline import process_requests
from txnflow.session import work_dir
from txnflow.sources import tables
from txnflow.sources.requests import clean_requests

ABSENT = schemas.ABSENT


def requests_df(spark, rows):
    """rows: (uid, request_uid, txn_id, type, read_keys, writes, ts_ms); one reply address."""
    data = [(u, r, "client.test", 9000, t, ty, rk, w, ts) for u, r, t, ty, rk, w, ts in rows]
    return spark.createDataFrame(data, schemas.REQUESTS)


def accounts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNTS)


def test_resolve_reads_gives_absent_for_missing_keys(spark):
    acc = accounts_df(spark, [("1", 1.0, 1), ("2", 2.0, 2), ("3", 3.0, 3)])
    reqs = requests_df(
        spark, [(1, "r1", "t1", "READ", ["1", "3"], None, 10), (2, "r2", "t2", "READ", ["2", "4"], None, 11)]
    )
    accesses = rq.normalize_requests(rq.assign_txn_ids(reqs)).filter(~F.col("is_write"))
    got = sorted((r.key, r.amount, r.version) for r in store.resolve_reads(accesses, acc).collect())
    assert got == [("1", 1.0, 1), ("2", 2.0, 2), ("3", 3.0, 3), ("4", 0.0, ABSENT)]


def steps_above_scan(df):
    """The steps of the physical plan that the rows of its only file scan pass through."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    (at,) = [i for i, line in enumerate(lines) if "FileScan" in line]
    above, least = [], depth[at]
    for i in range(at - 1, -1, -1):
        if depth[i] < least:
            above.append(lines[i])
            least = depth[i]
    return above


def test_store_laid_out_by_key_is_read_in_place(spark):
    keys = [f"k{i}" for i in range(500)]
    acc = spark.createDataFrame([(k, float(i), i + 1) for i, k in enumerate(keys)], "key string, amount double, version long")
    rows = [(f"t{i}", f"r{i}", i, 10, 0, f"k{i * 7 % 600}") for i in range(300)]
    accesses = spark.createDataFrame(rows, "txn_id string, request_uid string, uid long, ts_ms long, pos int, key string")
    requests = spark.createDataFrame(
        [(1, "a", "h", 1, "t", "READ", ["k3", "k9", "none"], None, 5), (2, "b", "h", 1, "t", "COMMIT", None, [("k4", 1.0)], 6)], schemas.REQUESTS
    )
    path = work_dir(spark, "by-key")
    stored = store.save_by_key(acc, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets=5)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for look_up in (lambda s: store.resolve_reads(accesses, s), lambda s: store.distinct_keys(requests, s)):
            got = look_up(stored)
            above = steps_above_scan(got)
            assert any("SortMergeJoin" in step for step in above) and not any("Exchange" in step for step in above)
            assert sorted(got.collect()) == sorted(look_up(acc).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_apply_history_versions_by_commit_time(spark):
    empty = accounts_df(spark, [])
    history = spark.createDataFrame([("key", 1.0, 1), ("key2", 2.0, 2)], "key string, amount double, version bigint")
    got = sorted(tuple(r) for r in store.apply_history(empty, history).collect())
    assert got == [("key", 1.0, 1, 1), ("key2", 2.0, 2, 2)]


def test_apply_write_log_is_idempotent_and_order_free(spark):
    acc = accounts_df(spark, [("a", 1.0, 5), ("b", 2.0, 9)])
    log = spark.createDataFrame(
        [(3, "a", 7.0, 8, "x"), (1, "a", 6.0, 8, "y"), (2, "b", 3.0, 4, "z"), (3, "a", 7.0, 8, "x")],
        schemas.APPLIED_WRITES,
    )
    once = store.apply_write_log(acc, log)
    twice = store.apply_write_log(once, log)
    reversed_log = spark.createDataFrame(list(reversed(log.collect())), schemas.APPLIED_WRITES)
    a = sorted(tuple(r) for r in once.collect())
    assert a == [("a", 7.0, 8, 8), ("b", 2.0, 9, 4)]
    assert sorted(tuple(r) for r in twice.collect()) == a
    assert sorted(tuple(r) for r in store.apply_write_log(acc, reversed_log).collect()) == a


def test_gather_holds_reads_until_commit(spark):
    reqs = requests_df(
        spark, [(1, "r1", "t1", "READ", ["key"], None, 0), (2, "r2", "t1", "COMMIT", None, [("key", 1.0)], 1)]
    )
    g = rq.gather_transactions(rq.assign_txn_ids(reqs)).collect()
    assert len(g) == 1
    assert [tuple(r) for r in g[0].reads] == [("key", 0)] and g[0].late_reads == 0
    only_read = requests_df(spark, [(1, "r1", "t9", "READ", ["key"], None, 0)])
    assert rq.gather_transactions(rq.assign_txn_ids(only_read)).count() == 0


def _run(spark, reqs, acc):
    return process_requests(reqs, acc, work_dir(spark, "test-run"))


def test_require_reads_flags_blind_commits(spark):
    log = requests_df(
        spark,
        [
            (1, "a", "read", "READ", ["k"], None, 5),
            (2, "b", "read", "COMMIT", None, [("k", 1.0)], 6),
            (3, "c", "blind", "COMMIT", None, [("k", 2.0)], 7),
            (4, "d", "late", "COMMIT", None, [("k", 3.0)], 8),
            (5, "e", "late", "READ", ["k"], None, 9),
            (6, "f", "empty", "READ", [], None, 9),
            (7, "g", "empty", "COMMIT", None, [], 10),
        ],
    )
    got = {r.txn_id: r.has_read for r in rq.require_reads(rq.gather_transactions(log)).collect()}
    assert got == {"read": True, "blind": False, "late": False, "empty": False}


def test_requests_from_transfers_read_both_accounts_then_commit(spark, data_dir):
    base = f"{data_dir}/odd"
    requests = queries.requests_from_transfers(spark, base).collect()
    assert len({r.request_uid for r in requests}) == len(requests) and all(r.request_uid for r in requests)
    got = sorted((r.txn_id, r.type, r.ts_ms, r.read_keys, r.writes and [tuple(w) for w in r.writes]) for r in requests)
    expected = []
    held = {a.key: a.amount for a in tables.read_accounts(spark, base).collect()}
    for t in set(tables.read_transfers(spark, base).collect()):
        if t.source != t.target:
            writes = [(t.source, held.get(t.source, 0.0) - t.amount), (t.target, held.get(t.target, 0.0) + t.amount)]
            expected += [(t.txn_id, "READ", t.read_ms, [t.source, t.target], None), (t.txn_id, "COMMIT", t.commit_ms, None, writes)]
    assert got == sorted(expected)


def test_end_to_end_read_then_commit(spark):
    acc = accounts_df(spark, [("alice", 100.0, 1), ("bob", 50.0, 1)])
    reqs = requests_df(
        spark,
        [
            (1, "r1", "tx", "READ", ["alice", "bob"], None, 10),
            (2, "r2", "tx", "COMMIT", None, [("alice", 50.0), ("bob", 100.0)], 20),
        ],
    )
    out = _run(spark, reqs, acc)
    assert [r.status for r in out.verdicts.collect()] == [200]
    assert sorted((r.key, r.amount) for r in out.accounts.collect()) == [("alice", 50.0), ("bob", 100.0)]
    read = [r for r in out.responses.collect() if r.status == 0][0]
    assert [(e.key, e.value) for e in read.key_values] == [("alice", 100.0), ("bob", 50.0)]


def test_end_to_end_stale_reader_loses(spark):
    acc = accounts_df(spark, [("alice", 100.0, 1), ("bob", 50.0, 1)])
    reqs = requests_df(
        spark,
        [
            (1, "r1", "t1", "READ", ["alice", "bob"], None, 10),
            (2, "r2", "t2", "READ", ["dummy"], None, 11),
            (3, "r3", "t2", "COMMIT", None, [("alice", 75.0), ("bob", 75.0)], 12),
            (4, "r4", "t1", "COMMIT", None, [("alice", 50.0), ("bob", 100.0)], 13),
        ],
    )
    out = _run(spark, reqs, acc)
    assert sorted((r.txn_id, r.status) for r in out.verdicts.collect()) == [("t1", 412), ("t2", 200)]
    assert sorted((r.key, r.amount) for r in out.accounts.collect()) == [("alice", 75.0), ("bob", 75.0)]


def test_unknown_requests_pass_and_get_nothing(spark):
    reqs = requests_df(spark, [(i, None, None, "UNKNOWN", None, None, 100 + i) for i in range(10)])
    clean = clean_requests(reqs)
    assert clean.count() == 10
    lv = rl.judge_request_log(clean)
    assert lv.rows.count() == 0
    accounts = accounts_df(spark, [])
    assert rl.build_responses(lv, rl.merged_requests(lv, accounts)).count() == 0


def test_empty_read_gets_empty_response(spark):
    reqs = requests_df(spark, [(1, "answer-me", None, "READ", [], None, 5)])
    lv = rl.judge_request_log(clean_requests(reqs))
    resp = rl.build_responses(lv, rl.merged_requests(lv, accounts_df(spark, []))).collect()
    assert len(resp) == 1 and resp[0].status == 0 and list(resp[0].key_values) == []
    assert resp[0].endpoint == "client.test:9000"


def test_assigned_ids_are_stable_distinct_and_new(spark):
    reqs = requests_df(
        spark,
        [
            (1, "a", None, "READ", ["k"], None, 1),
            (1, "a", "", "READ", ["k"], None, 2),
            (2, "b", "given", "READ", ["k"], None, 3),
        ],
    )
    first = sorted((r.ts_ms, r.txn_id, r.minted) for r in rq.assign_txn_ids(reqs).collect())
    second = sorted((r.ts_ms, r.txn_id, r.minted) for r in rq.assign_txn_ids(reqs).collect())
    assert first == second
    minted = [t for _, t, m in first if m]
    assert len(minted) == 2 and len(set(minted)) == 2 and all(t and t != "given" for t in minted)
    assert [t for _, t, m in first if not m] == ["given"]


def _random_transfers(seed=7, n=70):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        src = "pool" if rnd.random() < 0.3 else f"u{rnd.randrange(12)}"
        dst = f"u{rnd.randrange(12)}"
        read = rnd.randrange(0, 2_000)
        rows.append((f"t{i:03d}", src, dst, float(rnd.randrange(100)), read, read + rnd.randrange(1, 120)))
    return rows


def test_conflict_components_match_brute_force(spark):
    rows = _random_transfers()
    kept = [r for r in rows if r[1] != r[2]]
    parent = {r[0]: r[0] for r in kept}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in kept:
        for t in kept:
            shared = {u[1], u[2]} & {t[1], t[2]}
            if u is not t and shared and t[4] <= u[5] <= t[5]:
                a, b = find(u[0]), find(t[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for r in kept:
        groups.setdefault(find(r[0]), []).append(r[0])
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    df = spark.createDataFrame(rows, schemas.TRANSFERS)
    got = {r.txn_id: (r.component, r.size) for r in conflict_components(df).collect()}
    assert got == expected


def test_retry_drives_every_transfer_to_commit(spark):
    df = spark.createDataFrame(_random_transfers(3, 40), schemas.TRANSFERS)
    log = retry_until_committed(df).collect()
    first = {r.txn_id: r.status for r in replay_transfer_log(df).outcome.collect()}
    by_transfer = {}
    for r in log:
        by_transfer.setdefault(r.transfer_id, []).append(r)
    assert set(by_transfer) == set(first)
    for tid, attempts in by_transfer.items():
        attempts.sort(key=lambda r: r.attempt)
        assert [a.attempt for a in attempts] == list(range(1, len(attempts) + 1))
        assert attempts[-1].status == 200 and all(a.status == 412 for a in attempts[:-1])
        assert attempts[0].status == first[tid]


def test_reads_of_a_transaction_are_listed_once(spark):
    rows = [("t", (9, 1, "c", [("a", 1.0)]), [(5, ["a", "b"]), (3, ["b"]), (12, ["c"])])]
    kinds = "txn_id string, c struct<ts_ms:long,uid:long,request_uid:string,writes:array<struct<key:string,value:double>>>, read_rows array<struct<ts_ms:long,keys:array<string>>>"
    gathered = rq.reduce_gathered(spark.createDataFrame(rows, kinds))
    assert gathered._jdf.queryExecution().optimizedPlan().toString().count("flatten(") == 1
    (row,) = gathered.collect()
    assert [tuple(r) for r in row.reads] == [("a", 5), ("b", 3)] and row.late_reads == 1
