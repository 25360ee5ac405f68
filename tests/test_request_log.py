"""Plans over small request logs made up for the tests."""

from __future__ import annotations

import time

import pandas as pd
import pytest

from txnflow import schemas
from txnflow.operators.requests import assign_txn_ids, gather_transactions
from txnflow.operators.transfers import replay_transfer_log, requeue_rejected
from txnflow.plans import queries
from txnflow.plans import request_log as rl
from txnflow.plans.undo import _follow, undo_client_commits
from txnflow.sources import tables
from txnflow.sources.requests import read_requests

H = ("h", 1)


def requests(spark, rows):
    """rows: (uid, request_uid, txn_id, read keys or writes, ts_ms); writes are (key, value) pairs."""
    out = []
    for uid, request, txn, payload, at in rows:
        commit = bool(payload) and isinstance(payload[0], tuple)
        out.append((uid, request, *H, txn, "COMMIT" if commit else "READ", None if commit else payload, payload if commit else None, at))
    return spark.createDataFrame(out, schemas.REQUESTS)


TIED = [
    (1, "r1", "t1", ["a", "b"], 10),
    (2, "c1", "t1", [("a", 1.0)], 20),
    (2, "c2", "t1", [("b", 2.0), ("a", 3.0)], 20),
    (3, "r2", "t2", ["a"], 15),
    (4, "c3", "t2", [("x", 1.0)], 30),
    (5, "r3", "t3", ["b"], 15),
    (6, "c4", "t3", [("y", 1.0)], 31),
    (7, "c5", "t1", [("z", 1.0)], 40),
]


def test_tied_first_commits_write_the_keys_of_all(spark):
    log = requests(spark, TIED)
    gathered = {r.txn_id: r for r in gather_transactions(assign_txn_ids(log)).collect()}
    assert [tuple(w) for w in gathered["t1"].writes] == [("a", 3.0), ("b", 2.0)]
    lv = rl.judge_request_log(log)
    got = {r.request_uid: (r.status, r.reason) for r in lv.rows.collect()}
    assert got == {
        "c1": (200, None), "c2": (200, None), "c3": (412, "stale_read"), "c4": (412, "stale_read"), "c5": (412, "duplicate_commit"),
    }
    assert {(r.key, r.amount) for r in rl.history_of(lv).collect()} == {("a", 3.0), ("b", 2.0)}


def test_responses_lie_by_endpoint_and_a_rerun_replaces_them(spark, tmp_path):
    kv = "array<struct<key:string,value:double>>"
    schema = f"endpoint string, request_uid string, txn_id string, status int, key_values {kv}"
    rows = [("a:1", f"r{i}", "t", 0, []) for i in range(50)] + [("b:2", "x", "t", 200, [("k", 1.0)])]
    for repeat in (rows, rows[:50], rows):
        counts = rl.write_responses(spark.createDataFrame(repeat, schema), str(tmp_path)).collect()
        assert {r.endpoint: r.responses for r in counts} == {"a:1": 50} | ({"b:2": 1} if len(repeat) > 50 else {})
    (folder,) = tmp_path.glob("endpoint=b*")
    assert [tuple(r) for r in spark.read.schema(schema).parquet(str(folder)).select("request_uid", "status").collect()] == [("x", 200)]


def undone(log, bad):
    """The rule taken literally.  log: (txn, reads, writes, client) of accepted transactions in order."""
    last, out = {}, {}
    for txn, reads, writes, client in log:
        out[txn] = client == bad or any(out.get(last.get(k), False) for k in reads)
        last.update(dict.fromkeys(writes, txn))
    return {t for t, mark in out.items() if mark}


def test_undo_follows_what_was_read(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    accounts, bad = tables.read_accounts(spark, base), "gw.ledger.example:7443"
    lv = rl.judge_request_log(read_requests(spark, base))
    got = undo_client_commits(lv, accounts, bad, slice_rows=60)
    clients = {(r.txn_id, r.uid, r.ts_ms): f"{r.response_host}:{r.response_port}" for r in lv.assigned.where("type = 'COMMIT'").collect()}
    accepted = {r.txn_id for r in rl.accepted_commits(lv).collect()}
    txns = sorted((r for r in lv.gathered.collect() if r.txn_id in accepted), key=lambda r: (r.commit_ms, r.txn_id))
    log = [(r.txn_id, [k.key for k in r.reads], [w.key for w in r.writes], clients[r.txn_id, r.commit_uid, r.commit_ms]) for r in txns]
    gone = undone(log, bad)
    assert {r.txn_id for r in got.transactions.collect()} == gone
    assert len([t for t in log if t[3] == bad]) < len(gone) < len(log)
    seeded = {r.key: (r.amount, r.version) for r in accounts.collect()}
    store, sound, writers, count = dict(seeded), dict(seeded), {}, {}
    for r in txns:
        for w in r.writes:
            store[w.key], writers[w.key] = (w.value, r.commit_ms), r.txn_id
            count[w.key] = count.get(w.key, 0) + (r.txn_id in gone)
            if r.txn_id not in gone:
                sound[w.key] = (w.value, r.commit_ms)
    expected = {(k, *store[k], *sound.get(k, (None, None)), count[k]) for k, t in writers.items() if t in gone}
    assert {tuple(r) for r in got.keys.collect()} == expected
    assert {r.key: (r.amount, r.version) for r in got.accounts.collect()} == sound
    assert undo_client_commits(lv, accounts, "nobody:1").keys.collect() == []


@pytest.mark.parametrize("lag", [0, 1_800_000, 10**12])
def test_reads_see_the_store_of_their_time(spark, data_dir, lag):
    base = f"{data_dir}/odd"
    written = {}
    for r in tables.read_table(spark, base, "accounts").collect():
        written.setdefault(r.key, []).append((r.version, 0, 0, r.amount))
    for r in tables.read_applied_writes(spark, base).collect():
        written.setdefault(r.key, []).append((r.version, 1, r.seq, r.amount))
    got = queries.resolve_reads_asof(spark, base, lag_ms=lag).collect()
    assert len(got) == queries.normalize_requests(spark, base).where("not is_write").count() > 100
    for r in got:
        seen = [w for w in written.get(r.key, []) if w[0] < r.ts_ms - lag]
        version, _, _, amount = max(seen, default=(schemas.ABSENT, 0, 0, 0.0))
        assert (r.version, r.amount) == (version, amount)


def test_merged_requests_and_account_changes(spark):
    accounts = spark.createDataFrame([("a", 5.0, 1), ("c", 7.0, 2)], "key string, amount double, version long")
    log = [*TIED, (8, "r5", "t5", ["c", "a", "new"], 50), (9, "r6", "t6", ["b"], 20)]
    lv = rl.judge_request_log(requests(spark, log))
    merged = {r.request_uid: [tuple(e) for e in r.key_values] for r in rl.merge_requests(lv, accounts).collect()}
    assert len(merged) == len(log)
    assert merged["r1"] == [("a", 5.0, 1), ("b", 0.0, schemas.ABSENT)] and merged["c2"] == [("b", 2.0, 0), ("a", 3.0, 0)]
    assert merged["r5"] == [("c", 7.0, 2), ("a", 3.0, 20), ("new", 0.0, schemas.ABSENT)]
    assert merged["r6"] == [("b", 0.0, schemas.ABSENT)], "a read sees only what was committed before it"
    changes = {tuple(r) for r in rl.account_changes(lv, accounts).collect()}
    assert changes == {("a", 5.0, 3.0, 1, 20, 20), ("b", None, 2.0, 1, 20, 20)}


def test_rejected_transfers_start_afresh(spark):
    rows = [("t1", "a", "b", 1.0, 0, 10), ("t2", "a", "c", 2.0, 5, 20), ("t3", "a", "b", 3.0, 11, 30), ("t4", "d", "b", 4.0, 12, 31)]
    transfers = spark.createDataFrame(rows + rows[1:2], schemas.TRANSFERS)
    accounts = spark.createDataFrame([("a", 9.0, 1, None)], "key string, amount double, version long, last_write long")
    got = [requeue_rejected(replay_transfer_log(transfers, accounts)).collect() for _ in range(2)]
    assert {(r.txn_id, r.source, r.target, r.amount) for r in got[0]} == {("t2", "a", "c", 2.0), ("t4", "d", "b", 4.0)}
    assert len({r.new_txn_id for r in got[0]} - {r[0] for r in rows}) == len(got[0]) == 2
    assert sorted(got[0]) == sorted(got[1])


def test_undone_transactions_are_followed_without_a_frame_for_each():
    # a chain in which each transaction reads what the one before wrote
    ids = range(40_000)
    chain = pd.DataFrame({"slice": 0, "txn_id": [f"t{i:05}" for i in ids], "key": "k", "commit_ms": list(ids), "is_read": True, "is_write": True})
    began = time.thread_time()
    followed = _follow(chain.assign(undone=[i == 7 for i in ids], incoming=None))
    assert time.thread_time() - began < 3
    assert followed["undone"].tolist() == [i >= 7 for i in ids]
