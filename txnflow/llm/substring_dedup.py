"""Remove passages that already occur in an earlier document.

A window is ``width`` consecutive words.  A word goes if a window that covers it also
occurs in a document with a smaller id.  Rabin-Karp hashes stand for the windows.

Counting one row per window would shuffle many times the corpus, so windows travel in
runs.  The smallest hash among the short grams inside a window is its anchor: equal
windows have equal anchors, and neighbours mostly share one, so all windows of one anchor
form a run of some twenty windows.

1. Runs whose gram occurs in one document only hold no repeated window.
2. Of equal runs, the one in the first document stands for all; the others go whole.
3. Where different runs share a gram, the windows of those first runs are counted singly.

Every step aggregates before it shuffles, and no step gathers the documents of a gram.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import Rolling, Words, find_words, mix, slices
from txnflow.llm.joins import join_evenly

WINDOW_WORDS = 50
GRAM_WORDS = 10
_WORD_BASE = 0xD6E8FEB86659FD93
_INDEX = np.uint64((1 << 24) - 1)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def _runs(words: Words, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: gram hash, run hash, text, first word in the slice, windows."""
    n = len(words.start)
    none = np.zeros(0, np.int64)
    if n < width:
        return none, none, none, none, none
    rolling = Rolling(words.hashes(), _WORD_BASE)
    at = np.arange(n - gram + 1)
    grams = mix(rolling.spans(at, at + gram))
    # the low bits hold the place, so that the leftmost of equal grams wins
    place = at.astype(np.uint64)
    anchor = _window_minimum((grams & ~_INDEX) | (place & _INDEX), width - gram + 1) & _INDEX
    text = words.text_of()
    start = np.flatnonzero(text[: n - width + 1] == text[width - 1 :])
    if not len(start):
        return none, none, none, none, none
    anchor = anchor[start].astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[start[1:]] != text[start[:-1]])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(start)))
    first, anchor = start[head], anchor[head]
    whole = rolling.spans(first, first + count + width - 1)
    run = mix(whole + ((anchor - first) * 4096 + count).astype(np.uint64))
    return grams[anchor].view(np.int64), run.view(np.int64), text[first], first, count


def _find_runs(width: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                words = find_words(part.column(2))
                grams, runs, text, first, count = _runs(words, width, gram)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams), pa.array(runs),
                        part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
                        pa.array((first - words.first[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    ],
                    ["gram", "run", "row", "id", "start", "windows"],
                )

    return find


def _flat(lists: pa.Array, field: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a field of all list entries, and the row each belongs to."""
    rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    return rows, pc.struct_field(pc.list_flatten(lists), field).to_numpy(zero_copy_only=False)


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i]``, ``start[i] + 1``, ... for ``count[i]`` values each, end to end."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)


def _hash_windows(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                words = find_words(part.column(2))
                rows, start = _flat(part.column(3), "start")
                count = _flat(part.column(3), "windows")[1].astype(np.int64)
                rows, start = np.repeat(rows, count), _spread(start.astype(np.int64), count)
                at = start + words.first[rows]
                hashes = mix(Rolling(words.hashes(), _WORD_BASE).spans(at, at + width))
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), part.column(0).take(rows), part.column(1).take(rows), pa.array(start.astype(np.int32))],
                    ["window", "row", "id", "start"],
                )

    return find


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words = find_words(part.column(1))
                rows, start = _flat(part.column(2), "start")
                count = _flat(part.column(2), "windows")[1].astype(np.int64)
                at = start.astype(np.int64) + words.first[rows]
                depth = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + count + width - 1, -1)
                keep = np.cumsum(depth)[:-1] == 0
                data, kept, spans = words.data.tobytes(), [], []
                for a, b in itertools.pairwise(words.first.tolist()):
                    own = data[words.start[a] : words.end[b - 1]].split() if b > a else []
                    edges = np.flatnonzero(np.diff(keep[a:b], prepend=True, append=True))
                    spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                    kept.append(b" ".join(itertools.compress(own, keep[a:b].tolist()) if len(edges) else own).decode())
                removed = np.add.reduceat(np.append(~keep, False), words.first[:-1], dtype=np.int64) * (np.diff(words.first) > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(words.first)), pa.array(removed), pa.array(spans, _SPANS), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "removed", "kept"],
                )

    return cut


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW_WORDS, gram: int = GRAM_WORDS
) -> DataFrame:
    """Cut every passage of ``width`` or more words that a document with a smaller id has too.

    Returns one row per document: its id, ``n_words``, ``n_removed``, ``removed`` (maximal
    intervals of word positions, end exclusive) and ``kept`` (the words left, joined by one
    space).  Windows are judged on the input, not on what is left of it.

    A null text has no words.  A document with a null id is neither cut nor a reason to
    cut others.  Rows with equal ids never cut each other.  ``gram`` only sets how windows
    are grouped on the way, not the result.
    """
    # as an expression, the text looks alike in both joins below, so they share its shuffle
    text = F.coalesce(text_column, F.lit("")).alias("text")
    every = documents.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).cast("long").alias("id"), text)
    named = every.where(F.col("id").isNotNull())

    runs = named.mapInArrow(_find_runs(width, gram), "gram long, run long, row long, id long, start int, windows int")
    runs = runs.persist(StorageLevel.DISK_ONLY)
    several = F.min("id") < F.max("id")
    spread = runs.groupBy("gram").agg(several.alias("several")).where("several").select("gram")
    shared = join_evenly(runs, spread, ["gram"], "left_semi").persist(StorageLevel.DISK_ONLY)
    classes = shared.groupBy("gram", "run").agg(F.min("id").alias("first"))
    varied = classes.groupBy("gram").agg((F.count("*") > 1).alias("varied")).where("varied")
    judged = join_evenly(shared, classes, ["gram", "run"])
    whole = judged.where("id > first").select("row", "start", "windows")
    open_runs = join_evenly(judged.where("id = first"), varied, ["gram"], "left_semi")

    listed = F.collect_set(F.struct("start", "windows")).alias("runs")
    windows = named.join(open_runs.groupBy("row").agg(listed), "row").select("row", "id", "text", "runs")
    windows = windows.mapInArrow(_hash_windows(width), "window long, row long, id long, start int")
    earliest = windows.groupBy("window").agg(F.min("id").alias("first"), several.alias("several")).where("several")
    again = join_evenly(windows, earliest, ["window"]).where("id > first").select("row", "start", F.lit(1).alias("windows"))

    removed = whole.union(again).groupBy("row").agg(listed)
    schema = "id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept string"
    none = F.array().cast("array<struct<start:int,windows:int>>")
    out = named.join(removed, "row", "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
    unnamed = every.where(F.col("id").isNull()).select("id", "text", none.alias("runs"))
    return out.union(unnamed).mapInArrow(_cut(width), schema).withColumnRenamed("id", id_column)


def removed_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and a digest of the text that stays."""
    cut = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")
