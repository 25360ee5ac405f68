"""BPE encoding by backtracking over longest matches, and decoding by an offset table.

Instead of merging the best pair again and again, the encoder walks a word once from left
to right and takes the longest token that starts at each place, found by an Aho-Corasick
automaton.  A table of pairs tells whether merging would really leave two tokens side by
side.  If it wouldn't, the walk tries the next shorter token and, when none is left, steps
back and never comes to that place again.  So the time is linear in the word's length, and
the tokens are those that the merges give.

Tokenizer files are those of the ``tokenizers`` library with byte-level word BPE and an
end-of-word suffix.  Such files drop white space and may turn text to lower case.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import slices

CACHED_WORDS = 200_000
CACHED_PAIRS = 200_000
_END = "\n"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Which tokens merging makes, and which it leaves side by side."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]]):
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {ids[a + b]: (ids[a], ids[b]) for a, b in merges}
        self.known: dict[tuple[int, int], bool] = {}
        self.real = {i: True for i in ids.values() if i not in self.halves}
        for (a, b), rank in self.rank.items():
            self.real[ids[merges[rank][0] + merges[rank][1]]] = self.real[a] and self.real[b] and self._apart(a, b, rank)

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether the text of both tokens, merged as one word, gives just these two tokens."""
        pair = left, right
        if (known := self.known.get(pair)) is None:
            if len(self.known) >= CACHED_PAIRS:
                self.known.clear()
            known = self.known[pair] = self._apart(left, right, len(self.rank))
        return known

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge of a rank below ``until`` joins the tokens across their border.

        Undoes the merges at the border, latest first.  Two pieces that touch there join if
        their own merge comes before either is used up; of equal merges the left one comes first.
        """

        def born(token: int) -> int:
            return self.rank[self.halves[token]] if token in self.halves else -1

        while True:
            if self.rank.get((left, right), until) < until:
                return False
            a, b = born(left), born(right)
            if a < 0 and b < 0:
                return True
            if a > b:
                left, until = self.halves[left][1], a
            else:
                right, until = self.halves[right][0], b + 1


class WordBpe(dict):
    """Maps pieces of normalised text between blanks to their token ids, as little-endian bytes."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model, self.split = spec["model"], None
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.merges = Merges(ids, [m if isinstance(m, list) else m.split(" ") for m in model["merges"]])
        self.matcher = ahocorasick.Automaton()
        for token, i in ids.items():
            if self.merges.real[i]:
                text = token.removesuffix(suffix) + _END if token.endswith(suffix) and token != suffix else token
                self.matcher.add_word(text[::-1], (len(text), i))
        self.matcher.make_automaton()
        for step in spec["pre_tokenizer"]["pretokenizers"]:
            if step["type"] == "Split":
                self.split = regex.compile(step["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        self.nfc, self.lower = "NFC" in steps, "Lowercase" in steps
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.border = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.characters = byte_characters()
        names = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        pieces = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.text = np.frombuffer(b"".join(pieces), np.uint8)
        self.offset = np.append(0, np.cumsum([len(p) for p in pieces]))

    def words(self, piece: str) -> list[str]:
        """Split a piece into words.  Characters that Python's Unicode tables lack are no letters;
        the library may know some that were assigned later."""
        if piece.isascii() or "Cn" not in map(unicodedata.category, piece):
            return self.split.findall(piece)
        shown = "".join(["!" if unicodedata.category(c) == "Cn" else c for c in piece])
        return [piece[m.start() : m.end()] for m in self.split.finditer(shown)]

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([i for word in self.words(piece) for i in self.encode_word(word)], "<u4").tobytes()
        if len(self) < CACHED_WORDS and len(piece) < 64:
            self[piece] = ids
        return ids

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, that is, of a text that merges never leave."""
        symbols = "".join([self.characters[b] for b in word.encode()])
        n = len(symbols) + 1
        choices: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for at, match in self.matcher.iter((symbols + _END)[::-1]):
            choices[n - 1 - at].append(match)
        # the last character and the end of the word are one symbol, so no token ends between them
        open_ends = [True] * (n + 1)
        open_ends[n - 1] = False
        tokens: list[int] = []
        starts: list[int] = []
        at, tried = 0, [0] * n
        while at < n:
            found = False
            while tried[at] < len(choices[at]):
                length, token = choices[at][tried[at]]
                tried[at] += 1
                if open_ends[at + length] and (not tokens or self.merges.side_by_side(tokens[-1], token)):
                    found = True
                    break
            if found:
                tokens.append(token)
                starts.append(at)
                at += length
                if at < n:
                    tried[at] = 0
            else:
                open_ends[at] = False
                at = starts.pop()
                tokens.pop()
        return tokens

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        parts = self.border.split(text) if "<" in text else [text]
        return b"".join([self.special[p] if p in self.special else self._encode_plain(p) for p in parts])

    def _encode_plain(self, text: str) -> bytes:
        if self.nfc:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # one character at a time, so a capital sigma has one lower-case form only
            text = text.replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own texts, with a space between them."""
        start = self.offset[ids]
        size = self.offset[ids + 1] - start
        ends = np.cumsum(size)
        if not len(ids):
            return b""
        return self.text[np.arange(ends[-1]) + np.repeat(start - ends + size, size)].tobytes()[:-1]


@lru_cache(maxsize=2)
def _load(spec: str) -> WordBpe:
    return WordBpe(spec)


def _spec(spark: SparkSession, path: str):
    """The tokenizer file, read once and sent to every executor; a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text with the tokenizer file at ``path``.

    Returns the id and ``ids``, a binary of little-endian unsigned 32-bit token ids, one
    row per input row.  The file's special tokens are recognised in the text; none are
    added.  A null text is taken as empty and has no ids.
    """
    spec = _spec(documents.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(spec.value)
        for batch in batches:
            for part in slices(batch, 1):
                ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["id", "ids"])
        # the worker outlives this task; the tables stay for the next one, the words go
        bpe.clear()
        bpe.merges.known.clear()

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded`` to the result of :func:`encode_texts`: the texts of the tokens.

    Files without a decoder keep each token as the vocabulary spells it, with a space
    between tokens.  Null ids give an empty text.
    """
    spec = _spec(encoded.sparkSession, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(spec.value)
        for batch in batches:
            for part in slices(batch, 1):
                texts = [bpe.decode(np.frombuffer(x or b"", "<u4").astype(np.int64)).decode() for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)


def word_tokenizer_file() -> str:
    """The word BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text they decode to."""
    path = word_tokenizer_file()
    both = decode_ids(encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), path), path)
    tokens = F.coalesce(F.octet_length("ids") / 4, F.lit(0)).cast("long").alias("n_tokens")
    return both.select("doc_id", tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
