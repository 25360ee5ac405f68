"""Fingerprints of edited texts, and the block tables against all pairs."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from txnflow.llm.fingerprints import count_within_radius, edited_fingerprints, fingerprint_edits, simhash, with_next_text, within_radius

SCHEMA = "doc_id long, text string, part string"


def test_search_finds_all_pairs_within_the_radius(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(80)] + [0, (1 << 64) - 1]
    for v in values[:60]:
        for _ in range(3):
            for _ in range(rng.randrange(0, 6)):
                v ^= 1 << rng.randrange(64)
            values.append(v)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in [*signed, None]], "fingerprint long")
    queries = table.limit(50)
    for radius, free in ((3, 2), (4, 1), (0, 1)):
        got = {(r.query, r.fingerprint, r.bits) for r in within_radius(queries, table, radius, free).collect()}
        pairs = {(a, b, ((a ^ b) & (1 << 64) - 1).bit_count()) for a in signed[:50] for b in signed}
        assert got == {p for p in pairs if p[2] <= radius}


def test_counts_equal_those_of_all_pairs(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    near = [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)]
    values = [*near, *near[:50], *(rng.getrandbits(64) for _ in range(100)), 0, 1, (1 << 64) - 1]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in [*signed, None]], "fingerprint long")
    for radius, free, tile in ((3, 1, 4096), (3, 2, 20), (2, 1, 50)):
        want = {a: sum(0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= radius for b in set(signed)) for a in set(signed)}
        got = {r.fingerprint: r.near for r in count_within_radius(table, radius, free, tile).collect()}
        assert got == {a: n for a, n in want.items() if n}


def test_table_of_documents(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(1, text), (2, text), (3, text + " end"), (4, None), (5, "something else entirely"), (6, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    bits = [int(got[i].fingerprint, 16) for i in range(1, 7)]
    for i, own in enumerate(bits, 1):
        assert got[i].n_near == sum(0 < (own ^ b).bit_count() <= 3 for b in set(bits))
    assert got[1].fingerprint == got[2].fingerprint and got[4].fingerprint == got[6].fingerprint == "0" * 16
    edited = text[: len(text) - len(text) // 4] + text[: len(text) // 4]
    assert got[1].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_each_document_meets_its_successor(spark):
    rng = random.Random(4)
    words = ["alpha", "beta", "gamma", "délta", "epsilon", "ζeta", "eta"]
    texts = {i * 7 - 50: " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 60, 900]))) for i in range(120)}
    texts[20], texts[34] = None, "x" * 200_000
    table = spark.createDataFrame([(i, t, "p") for i, t in texts.items()], SCHEMA).repartition(6)
    got = {r.doc_id: r for r in fingerprint_edits(table).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, row = texts[i] or "", got[i]
        cut = len(text) // 4
        assert row.n_chars == len(text)
        assert row.edited == text[: len(text) - cut] + (texts[after] or "")[:cut]
        own = simhash(pa.array([text, row.edited])).view(np.int64).tolist()
        assert [row.fingerprint, row.edited_fingerprint] == own
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1


def test_likeness_follows_the_edit():
    rng = random.Random(6)
    a, b = (" ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(2))
    own, near, far = simhash(pa.array([a, a[: len(a) * 3 // 4] + b[: len(a) // 4], b])).tolist()
    assert (own ^ near).bit_count() < 20 < (own ^ far).bit_count()


def test_odd_tables(spark):
    rows = [(None, "a b", "p"), (3, "c d e f", "p"), (3, "c d e f", "p"), (3, None, "p")]
    assert len(fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect()) == 4
    one = fingerprint_edits(spark.createDataFrame([(1, "abcd efgh", "p")], SCHEMA)).collect()
    assert [r.edited for r in one] == ["abcd efab"]
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).collect() == []
    assert with_next_text(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", 1).count() >= 5
