"""Merkle manifests against trees built in plain Python."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from txnflow.llm.manifest import fold_path, merkle_manifest, proven_documents, rank_by_id

LEAVES = "part string, id long, leaf string, slot string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of the nodes, and for each of them its siblings, level by level."""
    siblings = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], siblings


def manifest(rows):
    """rows: (part, id, leaf).  Returns (part, id, leaf, subroot, root, siblings)."""
    parts = {}
    for part, i, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((i, leaf))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    built = {p: tree([leaf for _, leaf in parts[p]]) for p in names}
    root, above = tree([built[p][0] for p in names])
    for p, upper in zip(names, above):
        for (i, leaf), own in zip(parts[p], built[p][1]):
            yield p, i, leaf, built[p][0], root, "".join(own + upper)


def key(row):
    return tuple((x is not None, x or 0 if isinstance(x, int) or x is None else x) if not isinstance(x, str) else (True, x) for x in row)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 3}, {"en": 4097, "de": 64, "zz": 65, None: 8}, {f"p{i}": i % 4 + 1 for i in range(20)}])
def test_equals_plain_tree(spark, sizes):
    rng = random.Random(4)
    rows = [(part, i, h(str(part), str(i)), "clash") for part, n in sizes.items() for i in rng.sample(range(-3 * n, 10**rng.choice([5, 12]) + n), n)]
    got = merkle_manifest(spark.createDataFrame(rows, LEAVES))
    joined = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "").alias("siblings")
    got = got.select("part", "id", "leaf", "subroot", "root", joined, "slot", fold_path(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert all(r.folded == r.root and r.slot == "clash" for r in got)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(manifest([r[:3] for r in rows]), key=key)


def test_repeated_and_missing_ids(spark):
    rows = [("a", i, h(str(n)), None) for n, i in enumerate([5, None, 5, 70, None, 5, -1, 64, 64, 2**62])] + [("a", 5, h("0"), None)] * 3
    table = spark.createDataFrame(rows, LEAVES)
    ranked = sorted(rank_by_id(table.drop("slot")).collect(), key=lambda r: r.slot)
    assert [r.slot for r in ranked] == list(range(13)) and {r["size"] for r in ranked} == {13}
    assert [(r.id, r.leaf) for r in ranked] == sorted(((r[1], r[2]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    got = merkle_manifest(table).select("part", "id", "leaf", "subroot", "root").collect()
    assert sorted(map(tuple, got), key=key) == sorted((m[:5] for m in manifest([r[:3] for r in rows])), key=key)
    assert merkle_manifest(table.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tampered_documents_are_found(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def leaf(d, text):
        values = [None if v is None else str(v) for v in (d.doc_id, d.source, d.lang, d.n_chars, text)]
        return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])

    documents = {d.doc_id: d for d in spark.read.parquet(f"{base}/documents.parquet").collect()}
    expected = {i: rest for _, i, *rest in manifest([(d.lang, i, leaf(d, d.text)) for i, d in documents.items()])}
    got = proven_documents(spark, base).collect()
    assert len(got) == len(documents)
    for r in got:
        d = documents[r.doc_id]
        assert [r.leaf, r.subroot, r.root] == expected[r.doc_id][:3] and r.proof_sha256 == h(expected[r.doc_id][3])
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and d.text is not None and d.text.translate(lower) != d.text
        assert r.verified == (r.folded_root == r.root) == (not changed)
    assert 0 < sum(r.verified for r in got) < len(got)
