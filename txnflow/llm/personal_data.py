"""Find personal data: exact patterns, and a conditional random field for what they miss.

The patterns cover the usual forms of e-mail addresses, IP addresses, card numbers and
phone numbers.  Greedy patterns lose values that stand side by side, and don't know rarer
forms such as national phone numbers.  A linear-chain conditional random field over the
shapes of words finds those.  It is trained on a small labelled table, and what it adds has
to pass the same checks as a pattern's match.

Nearly all words of a text can't carry a label in any best path: their own score for
"nothing" exceeds whatever their neighbours could add.  Such words cut the chain, so the
Viterbi algorithm only runs over the short stretches in between, many at a time.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import Rolling, Words, find_words, mix, slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_AT = re.compile(r"@|[\[(]at[\])]")


def luhn(digits: str) -> bool:
    """Check digit of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """The checks that a value must pass besides its form."""
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in parts)
    if kind == "email":
        return bool(_AT.search(text))
    digits = "".join(_DIGIT.findall(text))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of all that the patterns find, in code points, in order."""
    found = []
    end = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and _is_local(text[start - 1]):
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                end = m.end()
    if _DIGIT.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            if kind != 3 or "+" in text:
                found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(KINDS[kind], m[0])]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def _is_local(char: str) -> bool:
    return char.isascii() and (char.isalnum() or char in "._%+-")


# --- word shapes -------------------------------------------------------------------------

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 65, 97, 48, 97
_EDGE = np.uint64(1)


def shapes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word's shape, and a coarse class from 0 to 7.

    In a shape, runs of capitals and of small letters count as one letter, digits as many as
    there are, and all else stands for itself.  The coarse class tells whether a word has
    digits, letters and an at sign.
    """
    kind = _CLASS[words.data]
    keep = np.ones(len(kind), bool)
    keep[1:] = (kind[1:] != kind[:-1]) | (kind[1:] != 97) & (kind[1:] != 65)
    keep[words.start] = True
    place = np.append(0, np.cumsum(keep))
    hashes = mix(Rolling(kind[keep].astype(np.uint64)).spans(place[words.start], place[words.end]))
    coarse = np.zeros(len(words.start), np.int64)
    for bit, own in enumerate((kind == 48, (kind == 97) | (kind == 65), kind == 64)):
        count = np.append(0, np.cumsum(own))
        coarse |= (count[words.end] > count[words.start]).astype(np.int64) << bit
    return hashes, coarse


def _neighbours(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    before, after = np.roll(hashes, 1), np.roll(hashes, -1)
    full = first[1:] > first[:-1]
    before[first[:-1][full]] = _EDGE
    after[first[1:][full] - 1] = _EDGE
    return before, after


# --- the chain ---------------------------------------------------------------------------


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field; label 0 is "nothing".

    Each of the ``KINDS`` has two labels: ``1 + i`` for the first word of a value, and
    ``1 + len(KINDS) + i`` for the words that continue it.  So values of one kind can stand
    side by side.

    ``known`` are the shapes seen in training, sorted.  ``own``, ``before`` and ``after`` weigh
    the shape of a word and of its neighbours, with a last row for unknown shapes.
    """

    known: np.ndarray
    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    coarse: np.ndarray
    step: np.ndarray

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, len(self.known))

    def emissions(self, words: Words) -> np.ndarray:
        hashes, coarse = shapes(words)
        before, after = _neighbours(hashes, words.first)
        return self.own[self._find(hashes)] + self.coarse[coarse] + self.before[self._find(before)] + self.after[self._find(after)]

    def label(self, words: Words) -> np.ndarray:
        """The best label of every word."""
        labels = np.zeros(len(words.start), np.int64)
        if not len(labels):
            return labels
        scores = self.emissions(words)
        places = self._open(scores, words)
        if not len(places):
            return labels
        text = words.text_of()[places]
        new = np.append(True, (np.diff(places) > 1) | (np.diff(text) > 0))
        start = places[new]
        length = np.diff(np.append(np.flatnonzero(new), len(places)))
        ends = words.first[text[new] + 1]
        for size in np.unique(length):
            at = start[length == size]
            labels[at[:, None] + np.arange(size)] = self._viterbi(scores, at, int(size), at == words.first[text[new][length == size]], at + size == ends[length == size])
        return labels

    def _open(self, scores: np.ndarray, words: Words) -> np.ndarray:
        """Places of the words that may carry a label in a best path.

        Those are the words where some label, with the most that its neighbours can add to it,
        scores as much as "nothing".  A neighbour that is not among them is "nothing" itself
        and adds less, so the rest is looked through again until it hardly shrinks.
        """
        before, after = self.step - self.step[:, :1], (self.step - self.step[:1]).T
        most = [np.maximum(x.max(axis=0), 0)[1:, None] for x in (before, after)]
        least = [x[0, 1:, None] for x in (before, after)]
        may = np.zeros(len(scores), bool)
        for label, gain in enumerate((most[0] + most[1])[:, 0], 1):
            may |= scores[:, label] + gain >= scores[:, 0]
        places = np.flatnonzero(may)
        lead = np.ascontiguousarray((scores[places, 1:] - scores[places, :1]).T)
        edge = np.zeros(len(scores) + 1, bool)
        edge[words.first] = True
        size = len(scores) + 1
        while len(places) < 0.9 * size:
            size = len(places)
            joined = np.append(np.append(False, np.diff(places) == 1), False)
            left, right = joined[:-1] | edge[places], joined[1:] | edge[places + 1]
            may = (lead + np.where(left, most[0], least[0]) + np.where(right, most[1], least[1]) >= 0).any(axis=0)
            places, lead = places[may], lead[:, may]
        return places

    def _viterbi(self, scores: np.ndarray, at: np.ndarray, size: int, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """Best paths of equally long stretches that stand between words labelled 0 or at a text's edge."""
        best = scores[at] + np.where(opens[:, None], 0, self.step[0])
        back = np.zeros((size, *best.shape), np.int64)
        for i in range(1, size):
            ways = best[:, :, None] + self.step
            back[i] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[at + i]
        path = np.zeros((len(at), size), np.int64)
        path[:, -1] = (best + np.where(closes[:, None], 0, self.step[:, 0])).argmax(axis=1)
        for i in range(size - 1, 0, -1):
            path[:, i - 1] = back[i, np.arange(len(at)), path[:, i]]
        return path


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_tagger(texts: list[str], spans: list[list[tuple[str, int, int]]], rounds: int = 300, ridge: float = 0.002) -> Tagger:
    """Fit the chain to labelled texts by gradient ascent on their likelihood.

    ``spans`` gives kind, start and end (code points) of the values in each text; words that
    overlap one get its labels.
    """
    words = find_words(pa.array(texts, pa.string()))
    n, k = len(words.start), 2 * len(KINDS) + 1
    text, gold = words.text_of(), np.zeros(n, np.int64)
    base = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    for i, (t, own) in enumerate(zip(texts, spans)):
        for kind, a, b in own:
            a, b = base[i] + len(t[:a].encode()), base[i] + len(t[:b].encode())
            inside = np.flatnonzero((text == i) & (words.start < b) & (words.end > a))
            gold[inside] = 1 + len(KINDS) + KINDS.index(kind)
            gold[inside[:1]] = 1 + KINDS.index(kind)
    hashes, coarse = shapes(words)
    known = np.unique(hashes)
    at = [np.where(np.isin(h, known), np.searchsorted(known, h), len(known)) for h in (hashes, *_neighbours(hashes, words.first))]
    # a rare shape also trains the row for unknown shapes, so unknown ones are not ignored
    sizes = [len(known) + 1] * 3 + [8]
    weights = [np.zeros((s, k)) for s in sizes] + [np.zeros((k, k))]
    squares = [np.full_like(w, 1e-8) for w in weights]
    features = [*at, coarse]
    length = np.diff(words.first)
    grid = words.first[:-1, None] + np.arange(length.max(initial=1))
    inside = np.arange(grid.shape[1]) < length[:, None]
    grid = np.where(inside, grid, 0)
    linked = text[1:] == text[:-1]
    for _ in range(rounds):
        scores = sum(w[f] for w, f in zip(weights, features))[grid]
        step = weights[4]
        forward = [scores[:, 0]]
        for i in range(1, grid.shape[1]):
            moved = _log_sum(forward[-1][:, :, None] + step, 1) + scores[:, i]
            forward.append(np.where(inside[:, i, None], moved, forward[-1]))
        total = _log_sum(forward[-1], 1)
        backward = np.zeros_like(scores[:, 0])
        share, moves = np.zeros((n, k)), np.zeros((k, k))
        for i in range(grid.shape[1] - 1, -1, -1):
            own = inside[:, i]
            share[grid[own, i]] = np.exp(forward[i] + backward - total[:, None])[own]
            if i:
                after = backward + scores[:, i]
                both = np.exp(forward[i - 1][:, :, None] + step + after[:, None, :] - total[:, None, None])
                moves += both[own].sum(axis=0)
                backward = np.where(own[:, None], _log_sum(step + after[:, None, :], 2), backward)
        error = np.eye(k)[gold] - share
        seen = np.zeros((k, k))
        np.add.at(seen, (gold[:-1][linked], gold[1:][linked]), 1)
        slopes = []
        for w, f in zip(weights, features):
            slope = np.zeros_like(w)
            np.add.at(slope, f, error)
            slopes.append(slope - ridge * n / 100 * w)
        slopes.append(seen - moves - ridge * n / 100 * step)
        for w, s, slope in zip(weights, squares, slopes):
            s += slope**2
            w += 0.5 * slope / np.sqrt(s)
    return Tagger(known, *weights)


# --- labelled examples -------------------------------------------------------------------

# Made-up sentences.  A kind in braces stands for a made-up value of that kind, ``{number}``
# for digits that are no personal data.
SENTENCES = """
Call {phone} before noon.|My number is {phone}, ask for the desk|{phone} {card} were on the slip|Fax {phone} or write to {email}
Send it to {email} today.|Contact: {email}|{email} and {email} both bounced,|The card {card} was declined.|Charge {card} please
{card} {phone} is what the note said|Host {ip} is down|Requests came from {ip}, then from {ip}.|ping {ip} {number} times
Order {number} shipped in {number} boxes.|Version {number} of the file has {number} lines|Das Buch kostet {number} Euro, sagt er.
In {number} the town had {number} houses.|Le prix est de {number} francs|Chapter {number}: the long road|key = "{number}" and nothing else
{card} {card} are both mine|Use {card} {card} {card} in turn|Old and new card: {card} {card}|{phone} {phone} reach the same desk
Ring {phone} {phone} or {phone}|Both lines, {phone} {phone}|From {ip} {ip} and {ip}|Ask {email} {email} about it
the rest of this line has no value in it at all, as most lines|And so it went on, day after day; nobody called.
SHOUTING!! NOTHING!! HERE!!|one | two | three | four|token*** other$$$ more%%% and&&& some###|"Quoted words," said the man (quietly).
""".strip()


def _made_up(kind: str, rng: random.Random) -> str:
    if kind == "phone":
        form = rng.choice(["+1 (###) 555-####", "(###) 555-####", "###-555-####", "###.555.####", "+## ### #######", "+1-###-555-####"])
    elif kind == "card":
        form = rng.choice(["################"] * 3 + ["#### #### #### ####", "####-####-####-####", "###############"])
    elif kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    elif kind == "email":
        name = rng.choice(["ann.example", "bob", "c_dee.42", "Eve-F"])
        return name + rng.choice(["@", "@", "[at]", "(at)"]) + rng.choice(["mail.example.com", "example.org", "mail8.example.com"])
    else:
        form = rng.choice(["#", "##", "####", "#.#", "#,###", "##%", "####-##-##", "##:##", "#######", "v#.#.#", "a##b#c###", "########", "#####-####", "ab#####f##"])
    return re.sub("#", lambda _: rng.choice("0123456789"), form)


def labelled_examples(repeats: int = 12, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """A small labelled table: ``text`` and the kind, start and end of the values in it."""
    rng, rows = random.Random(seed), []
    for sentence in re.split(r"(?<! )\|(?! )|\n", SENTENCES) * repeats:
        text, spans = "", []
        for part in re.split(r"(\{\w+\})", sentence):
            kind = part[1:-1] if part[:1] == "{" else None
            value = _made_up(kind, rng) if kind else part
            if kind in KINDS:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value
        rows.append((text, spans))
    return rows


# --- the operator ------------------------------------------------------------------------


def _stripped(value: str) -> tuple[int, str]:
    """A value without the punctuation around it, and how much was cut off before it."""
    bare = value.lstrip("\"'<[{,;:")
    return len(value) - len(bare), bare.rstrip("\"'>]},;:.!?")


def _cut_cards(words: list[str]) -> list[int] | None:
    """Where to cut words so that each piece is a valid card number, in as few pieces as can be.

    Gives the first word of each piece, or None if no cut uses up all words.  Groups of four
    digits look alike, so the chain can't tell where the next number begins; check digits do.
    """
    fewest: list[int | None] = [0]
    begin = [0]
    for end in range(1, len(words) + 1):
        ways = [(fewest[i] + 1, i) for i in range(max(0, end - 19), end) if fewest[i] is not None and valid("card", _stripped(" ".join(words[i:end]))[1])]
        pieces, first = min(ways, default=(None, 0))
        fewest.append(pieces)
        begin.append(first)
    if fewest[-1] is None:
        return None
    cuts, at = [], len(words)
    while at:
        at = begin[at]
        cuts.append(at)
    return cuts[::-1]


def tagged_spans(words: Words, labels: np.ndarray, texts: list[str]) -> list[list[tuple[int, str, int]]]:
    """The valid values among the labelled words, without the punctuation around them.

    A value begins at a word with a first-word label, and wherever the kind changes.
    """
    out: list[list[tuple[int, str, int]]] = [[] for _ in texts]
    places = np.flatnonzero(labels)
    if not len(places):
        return out
    text, label = words.text_of()[places], (labels[places] - 1) % len(KINDS)
    new = np.append(True, (np.diff(places) > 1) | (np.diff(text) > 0) | (np.diff(label) != 0))
    first = new | (labels[places] <= len(KINDS))
    runs = np.append(np.flatnonzero(new), len(places))
    starts = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    data = words.data.tobytes()
    for head, tail in zip(runs[:-1], runs[1:]):
        i, kind = int(text[head]), KINDS[label[head]]

        def values(heads: list[int]) -> list[tuple[int, str]]:
            """Byte offset and text of the values that begin at these words of the run."""
            found = []
            for a, b in zip(heads, [*heads[1:], tail - head]):
                at = int(words.start[places[head + a]])
                before, value = _stripped(data[at : words.end[places[head + b - 1]]].decode())
                found.append((at + before, value))
            return found

        found = values(np.flatnonzero(first[head:tail]).tolist())
        if kind == "card" and not all(valid(kind, v) for _, v in found):
            cut = _cut_cards([data[words.start[p] : words.end[p]].decode() for p in places[head:tail]])
            found = values(cut) if cut else found
        for at, value in found:
            if valid(kind, value):
                start = len(data[starts[i] : at].decode())
                out[i].append((start, kind, start + len(value)))
    return out


def _as_rows(spans: list[tuple[int, str, int]]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for a, k, b in spans]


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns the id, the text, ``base`` (what the patterns find) and ``spans`` (those and what
    the tagger adds where no pattern matched): kind, start and end in code points, end
    exclusive, ordered by start and kind.  Without a tagger, one is trained on
    :func:`labelled_examples`.  A null text counts as empty and has no spans.
    """
    if tagger is None:
        tagger = fit_tagger(*zip(*labelled_examples()))
    sent = documents.sparkSession.sparkContext.broadcast(tagger)
    order = {k: i for i, k in enumerate(KINDS)}
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = [t or "" for t in part.column(1).to_pylist()]
                words = find_words(part.column(1))
                base, spans = [], []
                for text, added in zip(texts, tagged_spans(words, sent.value.label(words), texts)):
                    exact = pattern_spans(text)
                    new = [x for x in added if all(x[2] <= a or b <= x[0] for a, _, b in exact)]
                    base.append(_as_rows(exact))
                    spans.append(_as_rows(sorted(exact + new, key=lambda x: (x[0], order[x[1]]))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(base, kind), pa.array(spans, kind)], ["id", "text", "base", "spans"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    name = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(find, f"id {name}, text string, base {SPANS}, spans {SPANS}")
    return out.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "base", "spans")


def mask_personal_data(documents: DataFrame, tagger: Tagger | None = None, text_column: str = "text") -> DataFrame:
    """Put ``[KIND]`` in place of personal data; overlapping values get the kind of the first.

    All columns stay, and null texts stay null.
    """
    if tagger is None:
        tagger = fit_tagger(*zip(*labelled_examples()))
    names = documents.columns
    plain = documents.toDF(*[f"c{i}" for i in range(len(names))])
    column = f"c{names.index(text_column)}"
    others = F.struct(*[c for c in plain.columns if c != column]) if len(names) > 1 else F.lit(None).cast("int")
    found = find_personal_data(plain.select(others.alias("others"), column), tagger, "others", column)
    masked = F.expr(f"""
        aggregate(spans, struct('' as text, 0 as end),
            (done, s) -> if(s.start >= done.end,
                struct(concat(done.text, substring({column}, done.end + 1, s.start - done.end), '[', upper(s.kind), ']') as text, s.end as end),
                struct(done.text as text, greatest(done.end, s.end) as end)),
            done -> concat(done.text, substring({column}, done.end + 1)))""")
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col(column)).alias(column)
    return found.select(*[text if c == column else F.col(f"others.{c}") for c in plain.columns]).toDF(*names)


def documents_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind the patterns find, a digest of where, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
