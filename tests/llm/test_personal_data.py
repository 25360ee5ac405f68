"""Patterns against the plain expressions, the chain against all paths, and masking.

All names, numbers and addresses here are made up for the test.
"""

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from txnflow.llm.arrays import find_words
from txnflow.llm.personal_data import KINDS, find_personal_data, fit_tagger, labelled_examples, luhn, mask_personal_data, pattern_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda m, digits: True,
                "ip": lambda m, digits: all(int(x) <= 255 for x in m.split(".")),
                "card": lambda m, digits: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda m, digits: 9 <= len(digits) <= 15,
            }[kind]
            if good(m[0], digits):
                out.append((m.start(), k, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(out)]


def test_patterns_equal_plain_expressions():
    rng = random.Random(8)
    pieces = ["a@b.c", "@", ".", "x_", "+1", " ", "-", "4539578763621486", "(415)", "10.0.0.1", "255", "256", "é", "0", "12", "٣", "%+", "d-e.f@g-h.i.j", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text
    assert luhn("4539578763621486") != luhn("4539578763621487")


def test_short_stretches_give_the_best_path():
    tagger = fit_tagger(*zip(*labelled_examples()))
    texts = ["call (415) 555-0134 now", "4539578763621486 +1 (415) 555-0134", "ann", "", "v1.2 10.0.0.1 in 2024 : ab12cd", "to c_dee.42[at]example.org or 12"]
    words = find_words(pa.array(texts))
    scores, labels = tagger.emissions(words), tagger.label(words)


    def value(start, path):
        return sum(scores[start + i, y] for i, y in enumerate(path)) + sum(tagger.step[x, y] for x, y in itertools.pairwise(path))

    for a, b in itertools.pairwise(words.first):
        paths = itertools.product(range(len(tagger.step)), repeat=b - a)
        assert tuple(labels[a:b]) == max(((value(a, p), p) for p in paths))[1]


def test_added_spans_and_masks(spark):
    rows = [
        (1, "é Call +1 (415) 555-0134 4539578763621486 now", "x"),  # side by side: the patterns lose both
        (2, "Mail ann@example.com, from 10.0.0.1.", "y"),
        (3, None, "z"), (4, "", "z"), (5, "plain words only, since 2024", None), (None, "10.0.0.1", "n"), (2, "Mail ann@example.com, from 10.0.0.1.", "y"),
        (6, "word " * 50_000 + "10.0.0.1", "long"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(table).collect()}
    assert [len(got[i].base) for i in (1, 2, 3, 4, 5, 6, None)] == [0, 2, 0, 0, 0, 1, 1]
    assert [(s.kind, s.start, s.end) for s in got[1].spans] == [("phone", 7, 24), ("card", 25, 41)]
    masked = mask_personal_data(table)
    assert masked.columns == table.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[1] == "é Call [PHONE] [CARD] now" and texts[2] == "Mail [EMAIL], from [IP]."
    assert texts[3] is None and texts[5] == rows[4][1] and texts[6].endswith("word [IP]")
    assert find_personal_data(table.limit(0)).collect() == []


def test_values_of_one_kind_side_by_side(spark):
    one, two = "4539578763621486", "4111111111111111"
    apart = [" ".join(c[i : i + 4] for i in range(0, 16, 4)) for c in (one, two)]
    rows = [
        (f"Paid with {one} {two} today.", "Paid with [CARD] [CARD] today."),
        (f"{one} {two} {one}", "[CARD] [CARD] [CARD]"),
        (f"Paid with {apart[0]} {apart[1]} today.", "Paid with [CARD] [CARD] today."),
        ("Call (415) 555-0134 (212) 555-0187 now", "Call [PHONE] [PHONE] now"),
        ("Call 415-555-0134 212-555-0187 now", "Call [PHONE] [PHONE] now"),
    ]
    table = spark.createDataFrame(rows, "text string, wanted string")
    for r in mask_personal_data(table).collect():
        assert r.text == r.wanted


def test_examples_carry_their_labels():
    for text, spans in labelled_examples(1):
        assert all(text[a:b].strip() == text[a:b] != "" for _, a, b in spans)
    assert np.mean([bool(s) for _, s in labelled_examples()]) > 0.3
