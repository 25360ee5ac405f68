"""Language identification with string kernels.

The kernel of two texts is the cosine of which character n-grams they hold, over several
lengths at once (a blended spectrum, presence only).  Landmark texts give a Nyström map of
that kernel, and kernel ridge regression fits one language against the rest on it.

A text's kernel values with all landmarks are a product of its presence row with the
landmarks' rows.  As the regression is linear in them, both products are done once, in
training; a text then needs one product, with one weight per n-gram and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import mix, slices, text_bytes

LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 15
TRAINING_TEXTS = 4000
LANDMARKS = 400
RIDGE = 1e-2
UNKNOWN = "und"
_FLAT = np.arange(256, dtype=np.uint8)
_FLAT[65:91] += 32
_FLAT[[*range(9, 14), *range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text: which n-gram buckets it holds.

    N-grams are runs of UTF-8 bytes in lower case for A-Z; digits and ASCII punctuation
    count as spaces.
    """
    data, offsets = text_bytes(texts)
    data = _FLAT[data]
    rows = np.zeros((len(texts), BUCKETS), bool)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    code = np.zeros(len(data), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        code = (code[: len(data) - n + 1] << np.uint64(8)) | data[n - 1 :]
        if n in LENGTHS and len(code):
            inside = text[: len(code)] == text[n - 1 :]
            rows[text[: len(code)][inside], (mix(code + np.uint64(n << 40))[inside] & np.uint64(BUCKETS - 1)).astype(np.int64)] = True
    return rows


def scaled(rows: np.ndarray) -> np.ndarray:
    """Presence rows of length one, whose products are the kernel."""
    out = rows.astype(np.float32)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """``weights`` of every n-gram bucket and language, plus a constant per language."""

    languages: list[str]
    weights: np.ndarray
    constant: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of each language in the evidence; rows add up to one."""
        margins = scaled(presence(texts)) @ self.weights + self.constant
        grown = np.exp(6 * (margins - margins.max(axis=1, keepdims=True)))
        return grown / grown.sum(axis=1, keepdims=True)


def fit(rows: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Train on the presence rows of labelled texts, packed to bits; the first ``landmarks`` serve as landmarks."""
    names = sorted(set(languages))
    marks = scaled(np.unpackbits(rows[:landmarks], axis=1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * max(values.max(initial=0), 1e-12)
    to_map = vectors[:, good] / np.sqrt(values[good])
    # unpacked a few at a time, as all rows together would take 30 times the memory
    kernel = [scaled(np.unpackbits(rows[i : i + 256], axis=1)) @ marks.T for i in range(0, len(rows), 256)]
    mapped = np.concatenate(kernel) @ to_map
    target = np.array([[1.0 if x == n else -1.0 for n in names] for x in languages])
    # each language weighs the same, however many texts it has
    weight = np.array([len(languages) / languages.count(n) for n in names])[[names.index(x) for x in languages]]
    weight = weight[:, None] / weight.sum()
    centre, mean = (mapped * weight).sum(axis=0), (target * weight).sum(axis=0)
    moved = mapped - centre
    solved = np.linalg.solve(moved.T @ (moved * weight) + ridge * np.eye(mapped.shape[1]) / len(names), moved.T @ ((target - mean) * weight))
    return LanguageModel(names, (marks.T @ (to_map @ solved)).astype(np.float32), (mean - centre @ solved).astype(np.float32))


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit a model on at most about ``texts`` labelled texts, chosen by a hash of the text.

    Every language gets an equal share of them.  Rows without a language or a letter are
    left out; None if no row is left.  The driver gets 4 KB for each chosen text.
    """
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    rows = rows.select(F.col(lang_column).alias("lang"), F.xxhash64(text_column).alias("hash"), F.col(text_column).alias("text"))
    share = -(-texts // max(1, rows.select("lang").distinct().count()))
    # the least hash of each slot: an even choice without sorting a language
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(share)).alias("slot")).agg(F.min("hash").alias("hash")).select("lang", "hash")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                packed = [x.tobytes() for x in np.packbits(presence(part.column(2)), axis=1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(packed, pa.binary())], ["lang", "hash", "bits"])

    picked = rows.join(F.broadcast(chosen), ["lang", "hash"]).mapInArrow(find, "lang string, hash long, bits binary")
    found = {(r.hash, r.lang): r.bits for r in picked.dropDuplicates(["lang", "hash"]).collect()}
    if not found:
        return None
    order = sorted(found)
    bits = np.frombuffer(b"".join(found[k] for k in order), np.uint8).reshape(len(order), -1)
    return fit(bits, [lang for _, lang in order])


def predict(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The most likely language of every whole text, and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there
    is no model.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for cut in slices(batch, 1):
                for at in range(0, cut.num_rows, 256):
                    part = cut.slice(at, 256)
                    known = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                    if model is None:
                        known[:] = False
                        names, score = np.full(len(known), UNKNOWN), np.zeros(len(known))
                    else:
                        scores = model.scores(part.column(1)).astype(np.float64)
                        names, score = np.array(model.languages, object)[scores.argmax(axis=1)], scores.max(axis=1)
                    names = [n if k else UNKNOWN for n, k in zip(names.tolist(), known)]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], ["id", "lang_pred", "score"])

    letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letter")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), letter)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(classify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training to measure accuracy."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    model = train(documents.where(~held_out))
    return predict(documents, model).select("doc_id", held_out, "lang_pred", "score")
