"""Exact search against all inner products."""

import math
import random

import numpy as np

from txnflow.llm.top_k import Search, cover_tree, top_k


def expected(queries, data, k):
    out = []
    for i, q in queries:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in data if j != i and len(v) == len(q))
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_clustered_points_with_ties():
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (12, 8))
    points = (centres[rng.integers(0, 12, 3000)] + rng.integers(-20, 20, (3000, 8))).astype(float)
    points[500:900] = points[500]
    ids = rng.permutation(3000).astype(np.int64) - 1000
    search = Search(ids[:400], points[:400], ids, points, 10)
    got = sorted(zip(*[x.tolist() for x in search.results()]))
    data = [(int(i), p) for i, p in zip(ids, points.astype(int).tolist())]
    assert got == sorted((q, j, s) for q, _, j, s in expected(data[:400], data, 10))
    tree = cover_tree(points)
    todo, leaves = [tree], []
    while todo:
        node = todo.pop()
        assert np.sqrt(((points[node.rows] - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-6
        todo += node.children
        leaves += [] if node.children else node.rows.tolist()
    assert sorted(leaves) == list(range(3000))


def test_table_with_odd_rows(spark):
    rng = random.Random(7)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)], 1, 2) for i in range(250)]
    rows += [rows[3], (300, None, 1, 2), (301, [1.0, None, 1.0, 1.0], 1, 2), (302, [math.nan] * 4, 1, 2), (303, [math.inf] * 4, 1, 2), (304, [], 1, 2), (None, [9.0] * 4, 1, 2)]
    rows += [(400, [1.0, 2.0], 1, 2), (401, [2.0, 2.0], 1, 2), (402, [0.0] * 4, 1, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int, rank int")
    got = sorted(tuple(r) for r in top_k(table.where("vec_id % 50 = 0 or vec_id = 402"), table, 5).collect())
    clean = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, *_ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    data = sorted(clean.items())
    assert got == expected([x for x in data if x[0] % 50 == 0 or x[0] == 402], data, 5)
    assert top_k(table.limit(0), table).collect() == [] and top_k(table, table.limit(0)).collect() == []
