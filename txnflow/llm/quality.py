"""Grade documents by ordinal regression on rated examples.

Ratings are ordered grades.  A text has one score, the sum of the weights of the terms it
holds, shared by all grades.  How much a text repeats itself is expressed in such terms too.
Ordered thresholds cut the scores into grades:
``P(grade > k) = sigmoid(score - threshold[k])``.  This gives an expected grade and, for
selection, the probability of a grade of at least so much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import Rolling, find_words, mix, slices, text_bytes

BUCKETS = 1 << 20
TRAINING_TEXTS = 8000
KEEP_FROM = 0.7
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CLASS = np.full(256, 3, np.uint8)
_CLASS[[32, *range(9, 14)]], _CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 0, 2, 1, 1, 1
_CAPITALS = 1
_RUNS = np.array([3, 4, 6, 8, 12, 16, 32, 64])
_SHARES = np.arange(1, 10) / 10


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash bucket of every term: runs of letters, of digits or of other signs.

    Letters count in lower case; a run that starts with two capitals adds a term of its own,
    and so does each degree of repetition.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _CLASS[data]
    edge = np.append(True, kind[1:] != kind[:-1])
    edge[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(edge)
    end = np.append(start[1:], len(data))
    real = kind[start] > 0
    start, end = start[real], end[real]
    hashes = mix(Rolling(_LOWER[data].astype(np.uint64) + np.uint64(1)).spans(start, end) + (end - start).astype(np.uint64))
    buckets = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
    text = np.searchsorted(offsets, start, side="right") - 1
    capital = (data >= 65) & (data < 91)
    loud = capital[start] & (end - start > 1) & capital[np.minimum(start + 1, len(data) - 1)]
    again, bands = _repetition(texts)
    return np.concatenate([text, text[loud], again]), np.concatenate([buckets, np.full(loud.sum(), _CAPITALS), bands])


def _repetition(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of the terms for repetition.

    There is one for every bound that the longest run of one word reaches, and one for every
    bound that the share of word pairs that stood in the text before reaches.  Pairs also
    show repeated lines, and unlike single words they seldom recur just because a text is long.
    """
    found = find_words(texts, lower=True)
    text, words = found.text_of(), found.hashes()
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    linked = text[1:] == text[:-1]
    head = np.flatnonzero(np.append(True, ~linked | (words[1:] != words[:-1])))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text[head], np.diff(np.append(head, len(text))))
    of = text[1:][linked]
    pairs = mix(words[:-1][linked] * np.uint64(3) + words[1:][linked]) + mix(of.astype(np.uint64))
    count = np.bincount(of, minlength=len(texts))
    new = np.bincount(of[np.unique(pairs, return_index=True)[1]], minlength=len(texts))
    share = 1 - new / np.maximum(count, 1)
    share[count == 0] = 0
    reached = np.column_stack([longest[:, None] >= _RUNS, share[:, None] >= _SHARES])
    again, band = np.nonzero(reached)
    return again, band + _CAPITALS + 1


@dataclass
class GradeModel:
    """``weights`` of the terms in ``buckets`` (sorted), and ascending ``thresholds`` between grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @property
    def faultless(self) -> float:
        """The probability of the best grade for a text without any fault, the highest there is."""
        return float(1 / (1 + np.exp(np.clip(self.thresholds[-1], -50, 50))))

    def above(self, texts: pa.Array) -> np.ndarray:
        """For every text and threshold, the probability that its grade lies above it."""
        text, bucket = terms(texts)
        at = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
        known = self.buckets[at] == bucket
        held = np.unique(text[known] * len(self.buckets) + at[known])
        score = np.bincount(held // len(self.buckets), self.weights[held % len(self.buckets)], len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 1000, ridge: float = 0.3) -> GradeModel:
    """Fit weights and thresholds to texts, given as their distinct term buckets, and grades from 0 up.

    A ridge penalty shrinks the weights, the more the weaker a term's effect is: by how many
    standard errors its texts' mean grade falls below that of all.  Terms of texts no worse
    than the mean can't count against a text, and get no weight.
    """
    size = np.array([len(r) for r in rows])
    text, bucket = np.repeat(np.arange(len(rows)), size), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    buckets, at, count = np.unique(bucket, return_inverse=True, return_counts=True)
    fallen = np.bincount(at, (grades.mean() - grades)[text], len(buckets)) if len(at) else np.zeros(0)
    effect = fallen / (max(grades.std(), 1e-9) * np.sqrt(count))
    worse = effect > 1e-6
    place = np.cumsum(worse) - 1
    text, at, buckets, effect = text[worse[at]], place[at[worse[at]]], buckets[worse], effect[worse]
    chance = np.sqrt(2 * np.log(len(count) + 1))  # about the strongest effect among as many terms without any
    penalty = ridge / len(rows) * (1 + (chance / effect) ** 6)
    top = int(grades.max(initial=1))
    above = grades[:, None] > np.arange(top)
    share = np.clip(above.mean(axis=0), 0.01, 0.99)
    thresholds = np.log(1 / share - 1)
    weights, square, square_t = np.zeros(len(buckets)), np.full(len(buckets), 1e-6), np.full(top, 1e-6)
    for _ in range(rounds):
        score = np.bincount(text, weights[at], len(rows))
        # cumulative link: the chance of a grade is the difference of neighbouring tails
        tail = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        full = np.column_stack([np.ones(len(rows)), tail, np.zeros(len(rows))])
        own = np.take_along_axis(full, grades[:, None], 1)[:, 0] - np.take_along_axis(full, grades[:, None] + 1, 1)[:, 0]
        slope = full * (1 - full)
        low, high = (np.take_along_axis(slope, grades[:, None] + i, 1)[:, 0] / np.maximum(own, 1e-9) for i in (0, 1))
        step = np.bincount(at, (low - high)[text], len(buckets)) / len(rows)
        step_t = (np.bincount(grades, -low, top + 1)[1:] + np.bincount(grades, high, top + 1)[:-1]) / len(rows)
        square += (step - penalty * weights) ** 2
        square_t += step_t**2
        # terms only count against a text, so a long text can't make up for its faults
        rate = 0.3 / np.sqrt(square)
        weights = np.minimum((weights + rate * step) / (1 + rate * penalty), 0)
        thresholds = np.maximum.accumulate(thresholds + 0.3 * step_t / np.sqrt(square_t))
    held = weights < 0
    if not held.any():
        return GradeModel(np.zeros(1, np.int64), np.zeros(1), thresholds)
    return GradeModel(buckets[held], weights[held], thresholds)


def train(
    documents: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text", grade_column: str = "grade", texts: int = TRAINING_TEXTS
) -> GradeModel | None:
    """Fit a model on at most ``texts`` rated documents, chosen by a hash of their id.

    Only the chosen ratings, a bounded number, meet the documents, so no text is shuffled.
    Whole texts are read in Spark; the driver gets their distinct term buckets.  Null ids,
    texts and grades are left out; None if nothing is left.
    """
    rated = ratings.select(F.xxhash64(id_column).alias("hash"), F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade"))
    first = F.min(F.struct("hash", "id", "grade")).alias("first")
    chosen = rated.dropna().groupBy(F.pmod("hash", F.lit(texts)).alias("slot")).agg(first).select("first.*")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                text, bucket = terms(part.column(2))
                held = np.unique(text * BUCKETS + bucket)
                lists = np.split((held % BUCKETS).astype(np.int32), np.searchsorted(held // BUCKETS, np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([x.tobytes() for x in lists], pa.binary())], ["grade", "hash", "terms"])

    picked = rows.join(F.broadcast(chosen), "id").select("grade", "hash", "text").mapInArrow(find, "grade int, hash long, terms binary")
    found = {r.hash: r for r in picked.groupBy("hash").agg(F.min("grade").alias("grade"), F.min("terms").alias("terms")).collect()}
    if not found:
        return None
    found = [found[k] for k in sorted(found)]
    return fit([np.frombuffer(r.terms, np.int32) for r in found], np.array([r.grade for r in found]))


def grade_texts(documents: DataFrame, model: GradeModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Grade every whole text.

    Returns the id, the ``expected_grade``, and ``at_least``: the probability of each grade
    from 1 up, or of a higher one.  A null text is graded like an empty one.  Without a
    model both are null.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                if sent.value is None:
                    none = pa.nulls(part.num_rows)
                    columns = [none.cast(pa.float64()), none.cast(pa.list_(pa.float64()))]
                else:
                    above = sent.value.above(part.column(1))
                    columns = [pa.array(above.sum(axis=1)), pa.array(above.tolist(), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "expected_grade", "at_least"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(grade, f"id {kind}, expected_grade double, at_least array<double>").withColumnRenamed("id", id_column)


def keep_good(documents: DataFrame, model: GradeModel | None, text_column: str = "text", least: float = KEEP_FROM) -> DataFrame:
    """The documents that may well have the best grade, all columns as they are.

    Their probability of it is at least ``least`` times that of a text without faults, so such
    texts stay however rare the best grade is among the rated ones.  Without a model all stay.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    column = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield part if sent.value is None else part.filter(pa.array(sent.value.above(part.column(column))[:, -1] >= least * sent.value.faultless))

    return documents.mapInArrow(keep, documents.schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from 0 to 2 for labelled documents: a point for good quality, a point for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, the probability of the best grade, and whether to keep it."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(documents, label_grades(spark.read.parquet(f"{base_dir}/labels.parquet")))
    best = F.element_at("at_least", -1)
    keep = best >= KEEP_FROM * model.faultless if model else F.lit(True)
    return grade_texts(documents, model).select("doc_id", "expected_grade", best.alias("p_best"), keep.alias("keep"))
