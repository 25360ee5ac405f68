"""SimHash groups against all pairs in plain Python."""

import random

import numpy as np
import pytest

from txnflow.llm.components import connected_components, spanning_links
from txnflow.llm.simhash_dedup import keep_first_of_group, near_duplicate_groups, near_links


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("tile", [8192, 7])
def test_links_connect_what_all_pairs_connect(spark, tile):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for v in list(values)[:25]:
        for _ in range(8):  # chains of small steps
            for _ in range(rng.randrange(1, 6)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    got = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4, tile).collect()
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert groups([(r.a, r.b) for r in got], signed) == groups(close, signed)
    assert all(groups(close, signed)[r.a] == groups(close, signed)[r.b] for r in got)


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    random.Random(1).shuffle(path)
    table = spark.createDataFrame(path + star + [(5000, 5000), (7, 8)], "a long, b long").repartition(9)
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)}
    a, b = spanning_links(np.array([5, 5, 4, 9]), np.array([4, 3, 3, 8]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(3, 4), (3, 5), (8, 9)]


def test_groups_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(5000))
    rows = [(8, "", "a"), (3, None, "b"), (4, "  \n", "c"), (9, "one TWO", None), (7, "One two", "d"), (1, long, "e"), (2, long + " end", "f"), (2, long + " end", "f"), (None, long, "g")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((str(r.doc_id), r.component_id) for r in near_duplicate_groups(table).collect())
    assert got == [("1", 1), ("2", 1), ("2", 1), ("3", 3), ("4", 3), ("7", 7), ("8", 3), ("9", 7), ("None", 1)]
    kept = keep_first_of_group(table)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "7", "None"]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
