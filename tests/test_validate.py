"""The fixed-point validator against hand-worked cases and a plain serial loop."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.prefix import hot_key_chunks, with_chunks
from txnflow.functions.slices import judge_in_slices
from txnflow.operators.validate import READ_TIME, VERSION, validate, validate_alone

ABSENT = -9223372036854775808

TXN = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("commit_ms", T.LongType()),
        T.StructField(
            "reads",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("at", T.LongType())])),
        ),
        T.StructField("writes", T.ArrayType(T.StructType([T.StructField("key", T.StringType())]))),
    ]
)


def txns(spark, rows):
    """rows: (txn_id, commit_ms, [(key, at)], [key])"""
    data = [(t, c, [(k, a) for k, a in r], [(k,) for k in w]) for t, c, r, w in rows]
    return spark.createDataFrame(data, TXN)


def statuses(spark, rows, mode=VERSION, **kw):
    v = validate(txns(spark, rows), mode=mode, **kw)
    got = {r.txn_id: (r.status, r.reason) for r in v.verdicts.collect()}
    return [got[r[0]] for r in rows], v


def serial(rows, mode, seed=None):
    """The commit rule taken literally: one transaction at a time in (commit, id) order."""
    last = dict(seed or {})
    out = {}
    for t, c, reads, writes in sorted(rows, key=lambda r: (r[1], r[0])):
        if not reads:
            out[t] = (412, "no_read")
            continue
        if mode == VERSION:
            stale = any(k in last and last[k] != at for k, at in reads)
        else:
            stale = any(k in last and last[k] >= at for k, at in reads)
        conflict = any(k in last and last[k] >= c for k in writes)
        if stale:
            out[t] = (412, "stale_read")
        elif conflict:
            out[t] = (412, "write_conflict")
        else:
            out[t] = (200, None)
            for k in writes:
                last[k] = c
    return out


def test_commit_overwrites_a_read_key(spark):
    # t1 reads key as never stored, then commits it: accepted
    got, _ = statuses(spark, [("t1", 1, [("key", ABSENT)], ["key"])])
    assert got == [(200, None)]


def test_same_millisecond_commits_one_wins(spark):
    got, _ = statuses(
        spark, [("t1", 5, [("key", ABSENT)], ["key"]), ("t2", 5, [("key", ABSENT)], ["key"])]
    )
    assert got == [(200, None), (412, "stale_read")]


def test_no_read_is_rejected(spark):
    got, _ = statuses(spark, [("t1", 10, [], ["a"])])
    assert got == [(412, "no_read")]


def test_read_only_fresh_then_stale(spark):
    rows = [("t1", 9, [("a", ABSENT)], []), ("t2", 10, [("a", ABSENT)], ["a"]), ("t3", 11, [("a", ABSENT)], [])]
    got, _ = statuses(spark, rows)
    assert [s for s, _ in got] == [200, 200, 412]


def test_unread_key_written_twice_in_one_millisecond(spark):
    rows = [("t1", 10, [("x", ABSENT)], ["a"]), ("t2", 10, [("y", ABSENT)], ["a"])]
    got, _ = statuses(spark, rows)
    assert got == [(200, None), (412, "write_conflict")]


def test_unread_key_written_a_millisecond_apart(spark):
    rows = [("t1", 10, [("x", ABSENT)], ["a"]), ("t2", 11, [("y", ABSENT)], ["a"])]
    got, _ = statuses(spark, rows)
    assert [s for s, _ in got] == [200, 200]


def test_rejected_writer_leaves_no_trace(spark):
    rows = [
        ("t1", 10, [("a", ABSENT)], ["a"]),
        ("t2", 11, [("a", ABSENT), ("b", ABSENT)], ["a", "b"]),
        ("t3", 12, [("b", ABSENT)], ["b"]),
    ]
    got, _ = statuses(spark, rows)
    assert [s for s, _ in got] == [200, 412, 200]


def test_write_skew_is_rejected(spark):
    rows = [("t1", 10, [("a", ABSENT), ("b", ABSENT)], ["a"]), ("t2", 11, [("a", ABSENT), ("b", ABSENT)], ["b"])]
    got, _ = statuses(spark, rows)
    assert got == [(200, None), (412, "stale_read")]


def test_seeded_key_then_fresh_read(spark):
    rows = [("t1", 10, [("a", 5)], ["a"]), ("t2", 11, [("a", 10)], ["a"])]
    got, _ = statuses(spark, rows)
    assert [s for s, _ in got] == [200, 200]


def test_two_reads_straddle_a_write(spark):
    rows = [("t1", 10, [("a", ABSENT)], ["a"]), ("t2", 12, [("a", ABSENT), ("a", 10)], ["b"])]
    got, _ = statuses(spark, rows)
    assert [s for s, _ in got] == [200, 412]


def test_version_no_commit_produced(spark):
    rows = [("t1", 10, [("a", ABSENT)], ["a"]), ("t2", 20, [("a", 15)], ["a"])]
    got, _ = statuses(spark, rows)
    assert [s for s, _ in got] == [200, 412]


def test_worst_case_chain_alternates(spark):
    rows = [(f"t{i:02d}", i + 1, [(str(i), ABSENT), (str(i + 1), ABSENT)], [str(i), str(i + 1)]) for i in range(40)]
    got, v = statuses(spark, rows)
    assert [s for s, _ in got] == [200 if i % 2 == 0 else 412 for i in range(40)]
    assert v.rounds < 10
    sliced, _ = statuses(spark, rows, slice_rows=9)
    assert sliced == got


@pytest.mark.parametrize("mode", [VERSION, READ_TIME])
def test_chain_of_two_thousand_links_on_one_key(spark, mode):
    # each transaction reads shortly before the last one commits
    rows = [(f"t{i:05d}", 10 * i + 10, [("pool", 10 * i - 5 * (i % 3 == 0) if i else 0)], ["pool", f"k{i % 7}"]) for i in range(2000)]
    expected = serial(rows, mode)
    got, v = statuses(spark, rows, mode=mode, slice_rows=1500, hot_key_rows=500, chunk_rows=100)
    assert got == [expected[r[0]] for r in rows]
    assert v.rounds < 20


def test_chain_over_many_slices_takes_few_rounds(spark):
    rows = [(f"t{i:05d}", 10 * i + 10, [("pool", 10 * i - 5 if i else 0)], ["pool"]) for i in range(1000)]
    got, v = statuses(spark, rows, mode=READ_TIME, slice_rows=20)
    assert [s for s, _ in got] == [200 if i % 2 == 0 else 412 for i in range(1000)]
    assert v.rounds < 12


def test_hot_keys_split_evenly_despite_one_old_row(spark):
    rows = spark.createDataFrame([("pool", 0)] + [("pool", 1_700_000_000_000 + i) for i in range(1000)] + [("cold", 5)], "key string, at bigint")
    chunks = with_chunks(rows, "key", "at", hot_key_chunks(rows, "key", "at", 100, 50))
    sizes = {r["_chunk"]: r["count"] for r in chunks.filter("_hot").groupBy("_chunk").count().collect()}
    assert len(sizes) >= 18 and max(sizes.values()) <= 60


def test_read_time_rule(spark):
    # t2 read a at 5, before t1 committed it at 10: stale
    rows = [("t1", 10, [("a", 1)], ["a"]), ("t2", 12, [("a", 5)], ["a"]), ("t3", 14, [("a", 11)], ["a"])]
    got, _ = statuses(spark, rows, mode=READ_TIME)
    assert [s for s, _ in got] == [200, 412, 200]


def test_seeded_last_write_index(spark):
    seed = spark.createDataFrame([("a", 7)], "key string, last_write bigint")
    rows = [("t1", 10, [("a", ABSENT)], ["a"]), ("t2", 11, [("a", 7)], ["a"])]
    got, _ = statuses(spark, rows, initial_last_write=seed)
    assert [s for s, _ in got] == [412, 200]


def test_alone_against_fixed_index(spark):
    lw = spark.createDataFrame([("a", 7)], "key string, last_write bigint")
    rows = [("t1", 10, [("a", 7)], ["a"]), ("t2", 7, [("a", 7)], ["a"]), ("t3", 11, [("a", 6)], [])]
    got = {r.txn_id: r.status for r in validate_alone(txns(spark, rows), lw).collect()}
    assert got == {"t1": 200, "t2": 412, "t3": 412}


def test_hot_key_chunks_give_same_verdicts(spark):
    rows = []
    for i in range(120):
        rows.append((f"t{i:03d}", 10 * i + (i % 7), [("pool", 10 * i - 15 + (i % 5)), (f"k{i % 9}", 10 * i - 3)], ["pool", f"k{i % 9}"]))
    plain, _ = statuses(spark, rows, mode=READ_TIME)
    chunked, _ = statuses(spark, rows, mode=READ_TIME, hot_key_rows=20, chunk_rows=7)
    assert plain == chunked
    expected = serial([(t, c, r, w) for t, c, r, w in rows], READ_TIME)
    assert plain == [expected[r[0]] for r in rows]


KEYS = st.sampled_from(["a", "b", "c", "d"])


@st.composite
def logs(draw, mode):
    n = draw(st.integers(min_value=1, max_value=14))
    rows = []
    for i in range(n):
        c = draw(st.integers(min_value=1, max_value=30))
        reads = draw(st.lists(st.tuples(KEYS, st.sampled_from([ABSENT, *range(0, 31)])), max_size=3))
        if mode == READ_TIME:
            reads = [(k, min(at, c) if at != ABSENT else c - draw(st.integers(0, 6))) for k, at in reads]
        writes = sorted(set(draw(st.lists(KEYS, max_size=3))))
        rows.append((f"t{i:02d}", c, reads, writes))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs(VERSION))
def test_matches_serial_loop_with_versions(spark, rows):
    got, _ = statuses(spark, rows, mode=VERSION, slice_rows=5)
    expected = serial(rows, VERSION)
    assert got == [expected[r[0]] for r in rows]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs(READ_TIME))
def test_matches_serial_loop_with_read_times(spark, rows):
    got, _ = statuses(spark, rows, mode=READ_TIME, slice_rows=5)
    expected = serial(rows, READ_TIME)
    assert got == [expected[r[0]] for r in rows]


def test_slices_judged_again_are_saved_twice_a_repeat(spark):
    # each row adds one to what it finds, so what comes into a slice depends on all slices before it
    saved = []

    def keep(df):
        saved.append(df)
        return df.checkpoint()

    def count_up(part):
        part = part.sort_values("commit_ms")
        start = part["incoming"].fillna(0).iloc[0]
        return part[["slice", "key", "commit_ms"]].assign(total=[int(start) + i + 1 for i in range(len(part))])

    rows = spark.range(200).select(F.col("id").alias("commit_ms"), F.lit("k").alias("key"))
    result = "slice int, key string, commit_ms bigint, total bigint"
    judged, repeats = judge_in_slices(rows, 200, 10, count_up, result, F.max("total"), {"total": F.lit(0).cast("long")}, keep)
    assert sorted((r.commit_ms, r.total) for r in judged.collect()) == [(i, i + 1) for i in range(200)]
    assert repeats > 2 and len(saved) == 2 * repeats + 2
