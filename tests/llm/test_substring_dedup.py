"""Repeated passages against a count of every window in plain Python."""

import re

from txnflow.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, id int"


def passage(seed: int, n: int) -> str:
    """Made-up words that do not repeat between seeds."""
    return " ".join(f"w{seed}x{i * 7919 % 1009}" for i in range(n))


def expected(rows, width):
    first: dict[tuple, int] = {}
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in sorted((x for x in words if x[0] is not None), key=lambda x: x[0]):
        for s in range(len(w) - width + 1):
            first.setdefault(tuple(w[s : s + width]), i)
    out = []
    for i, w in words:
        gone = [False] * len(w)
        for s in range(len(w) - width + 1) if i is not None else ():
            if first[tuple(w[s : s + width])] < i:
                gone[s : s + width] = [True] * width
        out.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    shared = passage(1, 60)
    rows = [
        (5, passage(2, 40) + "\n" + shared + " " + passage(3, 30)),
        (2, shared),
        (9, f"{passage(4, 10)}\t{shared}\x0b{passage(5, 5)}"),
        (9, f"{passage(4, 10)}\t{shared}\x0b{passage(5, 5)}"),
        (9, "another text of the same id " + shared),
        (7, " ".join(shared.split()[5:55])),  # exactly one window
        (8, " ".join(shared.split()[5:54])),  # one word short of a window
        (11, "again " * 400),
        (12, "again " * 55),
        (13, None),
        (14, ""),
        (15, " \n\t "),
        (None, shared),
        (-3, passage(6, 30_000)),
        (16, passage(6, 30_000)[100_000:]),
        (17, " é  " * 60),
        (18, " é  " * 60),
    ]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    for width, gram in ((50, 10), (12, 3)):
        out = remove_repeated_passages(table, width=width, gram=gram).collect()
        assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept) for r in out], key=str) == expected(rows, width)
        assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in out)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
