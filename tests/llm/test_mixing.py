"""Targets, draws and the mixed texts."""

from collections import Counter

import numpy as np

from txnflow.llm.mixing import mixed_texts, permute, plan_mix, shard_places, target_words

SCHEMA = "doc_id long, text string, source string, shard int, row string"


def test_targets_stop_at_twice_the_size():
    size = np.array([100, 1000, 10, 500])
    target = target_words(size, np.array([3.0, 1, 2, 3]), 1.5 * size.sum())
    assert np.isclose(target.sum(), 1.5 * size.sum())
    assert (target <= 2 * size + 1e-9).all()
    assert target[0] == 200 and target[2] == 20 and target[3] == 1000
    assert target_words(np.zeros(2, int), np.ones(2), 0.0).tolist() == [0, 0]


def test_permutations_and_places_are_complete():
    for n in (1, 2, 3, 100, 4097):
        got = permute(np.arange(n), np.full(n, n), np.full(n, 9, np.uint64))
        assert sorted(got.tolist()) == list(range(n))
    places = np.array([5000, 1, 0, 977])
    parts = [shard_places(places, k, 7, 3) for k in range(7)]
    assert sum(c for _, c in parts).tolist() == places.tolist()
    at = np.zeros(4, int)
    for first, count in parts:
        assert (first[count > 0] == at[count > 0]).all()
        at += count


def test_mix_takes_what_it_says(spark):
    rows = []
    for i in range(300):
        n = 0 if i % 50 == 0 else 37 * (i % 40) + 1
        rows.append((i, " \n".join(f"d{i}w{k}" for k in range(n)), ["a", "B", None, "é"][min(i % 7, 3)], 1, "x"))
    rows += [(500, None, "only null", 1, "x"), (None, "no id here", "a", 1, "x"), (7, rows[7][1], rows[7][2], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    plan = plan_mix(table, block=64)
    mixed = mixed_texts(table, plan)
    assert mixed.columns == table.columns
    taken = Counter(w for r in mixed.collect() for w in r.text.split())
    again = Counter(w for r in mixed_texts(table, plan_mix(table.repartition(7), block=64)).collect() for w in r.text.split())
    assert taken == again
    words = {w: (r[0], r[2]) for r in rows for w in (r[1] or "").split()}
    assert set(taken) <= set(words) and max(taken.values()) <= 2
    by_source = Counter()
    for w, n in taken.items():
        by_source[words[w][1]] += n
    targets = {r.source: r.target for r in plan.documents.collect()}
    for source, target in targets.items():
        assert abs(by_source[source] - target) <= max(130, 0.03 * target)
    assert plan.documents.count() == len(rows) - 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    plan = plan_mix(empty)
    assert plan.documents.collect() == [] and mixed_texts(empty, plan).collect() == []
