"""Near-duplicate documents by SimHash: tiled exact comparison of all fingerprints.

Every fingerprint is compared with every other that could lie within the radius, so the
result is exact.  What keeps the work small is the population count: two fingerprints that
differ in ``r`` bits have population counts that differ by ``r`` at most, in any part of
their bits.  Tiles hold fingerprints with the same counts in their upper and lower half,
and only tiles whose counts are close enough meet.

Equal fingerprints are merged before anything is compared, and a pair of tiles reports
only as many links as connect its fingerprints, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components, spanning_links
from txnflow.llm.joins import join_evenly
from txnflow.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
TILE = 8192
_STEP = 64
_SEED = 42
_CLEAN = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of a text: a bit is set if it is in over half their hashes."""
    words = (text or "").encode().translate(_CLEAN).split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.append(0, end[:-1] + 1)
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(start[: len(words) - k + 1].tolist(), end[k - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a long) of every document."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hash_texts, "id long, fingerprint long")


def _close(left: np.ndarray, right: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of two tiles, as positions; enough to connect what is close."""
    n = len(left)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    held = 0
    for at in range(0, n, _STEP):
        block = left[at : at + _STEP, None] ^ right[None, at if same else 0 :]
        i, j = np.nonzero(np.bitwise_count(block) <= radius)
        i, j = i + at, j + (at if same else 0)
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            a.append(i)
            b.append(j if same else j + n)
            held += len(i)
            if held > 1 << 20:
                i, j = spanning_links(np.concatenate(a), np.concatenate(b))
                a, b, held = [i], [j], 0
    return spanning_links(np.concatenate(a), np.concatenate(b))


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                left = np.frombuffer(batch.column(0)[k].as_buffer(), np.int64)
                right = np.frombuffer(batch.column(1)[k].as_buffer(), np.int64)
                same = batch.column(2)[k].as_py()
                i, j = _close(left.view(np.uint64), right.view(np.uint64), radius, same)
                both = left if same else np.concatenate([left, right])
                yield pa.RecordBatch.from_arrays([pa.array(both[i]), pa.array(both[j])], ["a", "b"])

    return compare


def near_links(distinct: DataFrame, radius: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of each other.

    ``distinct`` has one column ``fingerprint`` without repeats.  Tiles are blocks of at
    most about ``tile`` fingerprints with equal population counts of both halves; each
    travels to the cells of counts that the radius can reach, one way round.
    """
    upper = F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    lower = F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    cells = distinct.select("fingerprint", upper.alias("upper"), lower.alias("lower"))
    counts = cells.groupBy("upper", "lower").agg(F.ceil(F.count("*") / tile).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    # at most 33 x 33 cells exist, whatever the number of documents
    cells = cells.join(F.broadcast(counts), ["upper", "lower"]).withColumn("part", part)

    def pack(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"upper": [keys[0]], "lower": [keys[1]], "part": [keys[2]], "tile": [np.sort(rows["fingerprint"].to_numpy(np.int64)).tobytes()]})

    tiles = cells.groupBy("upper", "lower", "part").applyInPandas(pack, "upper int, lower int, part long, tile binary").checkpoint()
    steps = [(u, v) for u in range(radius + 1) for v in range(-radius, radius + 1) if u + abs(v) <= radius and (u, v) >= (0, 0)]
    reach = F.explode(F.array(*[F.struct(F.lit(u).alias("u"), F.lit(v).alias("v")) for u, v in steps]))
    sent = tiles.select("*", reach.alias("by")).select(
        (F.col("upper") + F.col("by.u")).alias("upper"), (F.col("lower") + F.col("by.v")).alias("lower"),
        F.col("part").alias("other"), F.col("tile").alias("right"), (F.expr("by.u = 0 and by.v = 0")).alias("home"),
    )
    pairs = tiles.join(sent, ["upper", "lower"]).where("not home or part <= other")
    pairs = pairs.select("tile", "right", F.expr("home and part = other").alias("same"))
    return pairs.repartition(F.xxhash64("tile", "right")).mapInArrow(_compare(radius), "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of ``radius`` bits or fewer.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    that links lead to, one row per input row.  Null and empty texts have fingerprint zero
    and are linked like any other.  Rows with a null id are fingerprinted and grouped, but
    never name a group; a group with null ids only has a null ``component_id``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, id_column, text_column, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = join_evenly(named, least, ["component"]).select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    joined = join_evenly(prints, labels, ["fingerprint"])
    return joined.select(F.col("id").alias(id_column), digits, "component_id")


def keep_first_of_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their near duplicates: of each group the smallest id stays.

    All columns are kept as they are.  A row with a null id stays, as nothing can name it.
    Of rows that repeat the kept id, all stay.
    """
    groups = near_duplicate_groups(documents, id_column, text_column)
    gone = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("_gone"))
    return documents.join(gone, documents[id_column] == F.col("_gone"), "left_anti")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
