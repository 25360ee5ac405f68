"""BPE ids and decoded texts against the tokenizers library."""

import random

import numpy as np
from tokenizers import Tokenizer

from txnflow.llm.bpe import WordBpe, decode_ids, encode_texts, word_tokenizer_file

ODD = [
    "", " ", "\n\t", "a", "I'm sure they'll say it's 100% 'Done'", "ΑΣ ΣΑΣ όσος İstanbul ǅ", "é ́x", "x y z\x1c\x1d\x85q",
    "<|endoftext|>a<|startoftext|><|endoftext|", "😀👩‍👩‍👧 漢字かな", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "..!!??--==</w></w>", "ẞ ﬁ ½ ² ٣٤", "the" * 3000, "\x00\x01 �",
]


def random_texts():
    rng = random.Random(5)
    for _ in range(1500):
        letters = rng.choice(["abcdefghijklmnopqrstuvwxyz", "aeth ns", "éèaßüñ xyzAB", "01'sdtrelvm .,", "".join(map(chr, range(0x20, 0x600)))])
        yield "".join(rng.choice(letters) for _ in range(rng.randrange(1, 80)))


def test_ids_equal_the_library():
    path = word_tokenizer_file()
    library = Tokenizer.from_file(path)
    bpe = WordBpe(open(path, encoding="utf-8").read())
    vocabulary = [t.removesuffix("</w>") for t in library.get_vocab()]
    for text in [*ODD, *random_texts(), *vocabulary[::7]]:
        ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids == expected, text
        assert bpe.decode(np.array(ids, np.int64)).decode() == library.decode(expected, skip_special_tokens=False), text


def test_tables(spark):
    path = word_tokenizer_file()
    library = Tokenizer.from_file(path)
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, ODD[4], "word " * 50_000])] + [(None, "a b", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(table, path), path).collect()
    assert len(got) == len(rows)
    for row in got:
        expected = library.encode(dict((r[0], r[1]) for r in rows)[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert decode_ids(encode_texts(table.limit(0), path), path).collect() == []
