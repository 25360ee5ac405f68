"""Token ids of a corpus in compact binary files: patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK`` values.  A block stores its minimum, then every value's
distance from it in as many bits as most of them need.  The few that need more are listed
apart, as patches.  An index holds where each block starts, so a reader can decode any
stretch of a file without what lies before it.

A file also lists its documents and where each one ends, since any id may occur inside a text.
Documents lie in ascending order of id, within a file and from file to file.

Files are written by the tasks themselves under names of their own.  Only those that the
returned table names count, so a task that runs twice leaves a spare file but no double rows.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.llm.arrays import find_words, slices
from txnflow.llm.bpe import word_tokenizer_file
from txnflow.session import work_dir

BLOCK = 128
IN_WIDTH = 115
"""So many values of a block of 128, or about 90%, fit the width it is packed at."""
FILE_IDS = 1 << 23
END_ID = 1
CACHED_IDS = 1 << 24
TEXT_BYTES = 1 << 21
HASHED_BYTES = 64

SECTIONS = {
    "low": "<u4", "width": "u1", "start": "<i8", "patches": "<i8", "patch_at": "u1", "patch": "<u4", "body": "u1",
    "doc_id": "<i8", "has_id": "u1", "doc_end": "<i8",
}


def _pack_blocks(values: np.ndarray) -> dict[str, np.ndarray]:
    """Pack rows of ``BLOCK`` values; ``start`` and ``patches`` count from the first of them."""
    low = values.min(axis=1)
    over = values - low[:, None]
    width = np.frexp(np.partition(over, IN_WIDTH - 1, axis=1)[:, IN_WIDTH - 1].astype(float))[1]
    row, at = np.nonzero(over >> width[:, None].astype(np.uint64))
    size = width * (BLOCK // 8)
    start = np.cumsum(size) - size
    body = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        bits = np.unpackbits(over[same].astype("<u4").view(np.uint8).reshape(len(same), BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :w].reshape(len(same), -1), axis=1, bitorder="little")
        body[start[same, None] + np.arange(packed.shape[1])] = packed
    patches = np.searchsorted(row, np.arange(len(values)))
    return {"low": low, "width": width, "start": start, "patches": patches, "patch_at": at, "patch": over[row, at], "body": body}


def pack_file(ids: np.ndarray, doc_ids: list[int | None], doc_ends: np.ndarray) -> bytes:
    """One file: the ids of consecutive documents, the documents' own ids, and where each ends."""
    padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK, np.uint32)
    padded[: len(ids)] = ids
    padded[len(ids) :] = ids[-1] if len(ids) else 0
    parts: dict[str, list[np.ndarray]] = {name: [] for name in SECTIONS}
    bytes_before = patches_before = 0
    for rows in np.split(padded.reshape(-1, BLOCK), range(4096, len(padded) // BLOCK, 4096)) if len(ids) else []:
        packed = _pack_blocks(rows)
        packed["start"] += bytes_before
        packed["patches"] += patches_before
        bytes_before += len(packed["body"])
        patches_before += len(packed["patch"])
        for name, part in packed.items():
            parts[name].append(part)
    parts["doc_id"] = [np.array([d or 0 for d in doc_ids], np.int64)]
    parts["has_id"] = [np.array([d is not None for d in doc_ids])]
    parts["doc_end"] = [doc_ends]
    sections = [np.concatenate([np.zeros(0, kind), *parts[name]]).astype(kind) for name, kind in SECTIONS.items()]
    return b"".join([np.array([len(s) for s in sections], "<i8").tobytes(), *[s.tobytes() for s in sections]])


class TokenFile:
    """A packed file, decoded on request."""

    def __init__(self, data: bytes):
        at = 8 * len(SECTIONS)
        self.part: dict[str, np.ndarray] = {}
        for count, (name, kind) in zip(np.frombuffer(data, "<i8", len(SECTIONS)), SECTIONS.items()):
            self.part[name] = np.frombuffer(data, kind, count, at)
            at += self.part[name].nbytes

    def documents(self) -> list[int | None]:
        return [int(d) if known else None for d, known in zip(self.part["doc_id"], self.part["has_id"])]

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids ``first`` up to ``last``; only the blocks that hold them are read."""
        blocks = slice(first // BLOCK, -(-last // BLOCK))
        low, width, start = (self.part[name][blocks] for name in ("low", "width", "start"))
        out = np.zeros((len(low), BLOCK), np.uint32)
        for w in np.unique(width[width > 0]).astype(int):
            same = np.flatnonzero(width == w)
            packed = self.part["body"][start[same, None] + np.arange(w * BLOCK // 8)]
            bits = np.zeros((len(same), BLOCK, 32), np.uint8)
            bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(same), BLOCK, w)
            out[same] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
        edges = np.append(self.part["patches"], len(self.part["patch"]))[blocks.start : blocks.stop + 1]
        if len(edges):
            here = slice(edges[0], edges[-1])
            out[np.repeat(np.arange(len(low)), np.diff(edges)), self.part["patch_at"][here]] = self.part["patch"][here]
        out += low[:, None]
        return out.ravel()[first - blocks.start * BLOCK : last - blocks.start * BLOCK]


class WordIds:
    """Encodes texts word by word, each distinct word once.

    No token, special ones included, holds white space, so a text has the ids of its words.
    Known words live in flat arrays, found by hash, which take a few bytes for each id.
    """

    def __init__(self, spec: str):
        # tasks already use all cores
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(e) for e in encoded], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, at, keys)
        self.first, self.count = np.insert(self.first, at, first), np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, count.sum())])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        words = find_words(texts)
        if len(self.ids) > CACHED_IDS:
            self._forget()
        hashes = words.hashes()
        # the rolling hash is meant for short words
        for i in np.flatnonzero(words.end - words.start > HASHED_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(words.data[words.start[i] : words.end[i]].tobytes())
        keys, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.known, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            self._learn(keys[new], [data[words.start[i] : words.end[i]].decode() for i in example[new]])
        at = np.searchsorted(self.known, keys)[which]
        count = self.count[at]
        ends = np.cumsum(count)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[at] - ends + count, count)]
        return ids, np.diff(np.append(0, ends)[words.first])


@lru_cache(maxsize=1)
def _load(spec: str) -> WordIds:
    return WordIds(spec)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
    end_id: int = END_ID, file_ids: int = FILE_IDS,
) -> DataFrame:
    """Encode every text, close it with ``end_id``, and write all ids below ``path``.

    ``path`` is a folder that all executors reach, as a path or a URI that Arrow's file
    systems know.  Returns one row per file: ``part`` and ``before`` give its place in the
    order (``before`` is how many ids earlier files of the part hold), ``file`` its name and
    ``n_ids`` its size.  Files hold whole documents and about ``file_ids`` ids.

    Null and empty texts have the end id alone.  Null document ids come first; rows with one
    id are ordered by a hash of their text, and repeated rows are all written.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        part, before = TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        docs: list[int | None] = []
        sizes: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal before
            name = f"part-{part:05d}-{uuid.uuid4().hex}.ids"
            ids = np.concatenate(held)
            with store.open_output_stream(f"{folder}/{name}") as out:
                out.write(pack_file(ids, docs, np.cumsum(np.concatenate(sizes))))
            row = pa.RecordBatch.from_pylist([{"part": part, "before": before, "file": name, "n_ids": len(ids)}])
            before += len(ids)
            for of_file in (held, docs, sizes):
                of_file.clear()
            return row

        words = _load(spec.value)
        for batch in batches:
            for rows in slices(batch, 1, min(TEXT_BYTES, 4 * file_ids)):
                ids, count = words.encode(rows.column(1))
                held.append(np.insert(ids, np.cumsum(count), end_id).astype(np.uint32))
                docs.extend(rows.column(0).to_pylist())
                sizes.append(count + 1)
                if sum(map(len, held)) >= file_ids:
                    yield close()
        if docs:
            yield close()

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, F.asc_nulls_first("id")).sortWithinPartitions(F.asc_nulls_first("id"), F.xxhash64("text"))
    # kept, as running the tasks again would write the files again
    return ordered.mapInArrow(write, "part long, before long, file string, n_ids long").checkpoint()


def read_token_files(files: DataFrame, path: str) -> DataFrame:
    """The documents in the files that :func:`write_token_files` named: ``doc_id``, ``start``
    (how many ids all documents before it have) and ``ids``, as little-endian unsigned 32-bit
    integers with the end id."""
    sizes = sorted((r.part, r.n) for r in files.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before_part = dict(zip([part for part, _ in sizes], np.cumsum([0, *[n for _, n in sizes]]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{folder}/{row['file']}") as source:
                    file = TokenFile(source.read())
                docs, ends = file.documents(), file.part["doc_end"]
                first = before_part[row["part"]] + row["before"]
                a = 0
                while a < len(docs):
                    begin = ends[a - 1] if a else 0
                    b = max(a + 1, int(np.searchsorted(ends, begin + (1 << 20), side="right")))
                    data = file.ids(int(begin), int(ends[b - 1])).tobytes()
                    cuts = np.append(begin, ends[a:b])
                    ids = [data[4 * (i - begin) : 4 * (j - begin)] for i, j in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(docs[a:b], pa.int64()), pa.array(first + cuts[:-1], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
                    a = b
            pa.default_memory_pool().release_unused()

    tasks = max(1, min(files.count(), 4 * int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


def written_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents to files, and tell from those where each document lies
    among all ids, how many it has, and their checksum."""
    path = work_dir(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path, word_tokenizer_file())
    tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(files, path).select("doc_id", "start", tokens, F.crc32("ids").alias("ids_crc32"))
