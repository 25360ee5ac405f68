"""Token files: packed blocks against their input, and whole tables against the tokenizers library."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnflow.llm.bpe import word_tokenizer_file
from txnflow.llm.token_files import TokenFile, WordIds, pack_file, read_token_files, write_token_files, written_documents
from txnflow.session import work_dir

# texts made up for the test
ODD = [
    "", " ", "\n\t", None, '"!" "quoted"', "ΑΣ ΣΑΣ όσος İstanbul", "é ́x", "x y z\x1c\x1d\x85q", "<|endoftext|>a <|startoftext|>",
    "😀👩‍👩‍👧 漢字かな", "a" * 5000, "ab " * 40_000, 'a "" b',
]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000, 128 * 4097 + 3])
@pytest.mark.parametrize("top", [1, 2, 50_000, 1 << 32])
def test_packed_ids_come_back(n, top):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, top, n).astype(np.uint32)
    ids[rng.random(n) < 0.9] //= 97  # most values small, some far out
    ends = np.array([0, n // 3, n])
    file = TokenFile(pack_file(ids, [None, -5, 7], ends))
    assert file.documents() == [None, -5, 7] and file.part["doc_end"].tolist() == ends.tolist()
    assert (file.ids(0, n) == ids).all()
    for first in {0, n // 2, max(0, n - 130)}:
        assert (file.ids(first, n) == ids[first:]).all() and (file.ids(first, min(n, first + 5)) == ids[first : first + 5]).all()


def test_few_large_values_do_not_widen_a_block():
    ids = np.full(128 * 100, 7, np.uint32)
    ids[::50] = 40_000
    assert len(pack_file(ids, [1], np.array([len(ids)]))) < 2 * len(ids) // 5


def test_texts_in_order_of_id(spark):
    library = Tokenizer.from_file(word_tokenizer_file())
    rng = random.Random(3)
    rows = [(i * 7 % 101, t, "clash") for i, t in enumerate(ODD * 3)] + [(None, "no id", None), (3, "same id", "x"), (3, "same id", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = work_dir(spark, "t-token-files")
    files = write_token_files(table, path, word_tokenizer_file(), file_ids=5000)
    assert files.count() > 4
    got = sorted(read_token_files(files, path).collect(), key=lambda r: r.start)
    expected = sorted((d is not None, d or 0, as_bytes([*library.encode(t or "", add_special_tokens=False).ids, 1])) for d, t, _ in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in got) == expected
    assert [(r.doc_id is not None, r.doc_id or 0) for r in got] == [e[:2] for e in expected]
    assert [r.start for r in got] == np.cumsum([0, *[len(r.ids) // 4 for r in got]])[:-1].tolist()
    empty = write_token_files(table.limit(0), path, word_tokenizer_file())
    assert read_token_files(empty, path).collect() == []


def test_forgetting_words_changes_nothing(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr("txnflow.llm.token_files.CACHED_IDS", 3)
    words = WordIds(open(word_tokenizer_file(), encoding="utf-8").read())
    library = Tokenizer.from_file(word_tokenizer_file())
    for texts in (["one two three", "two"], ["three four", None], ["one"]):
        ids, count = words.encode(pa.array(texts, pa.string()))
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(expected, []) and count.tolist() == [len(e) for e in expected]


def test_document_report(spark, data_dir):
    library = Tokenizer.from_file(word_tokenizer_file())
    base = f"{data_dir}/odd"
    start, expected = 0, []
    for d in spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect():
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, 1]
        expected.append((d.doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert sorted(map(tuple, written_documents(spark, base).collect())) == expected
