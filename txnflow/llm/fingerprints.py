"""Document fingerprints: SimHash with weighted terms, and a search by permuted block tables.

Each term of a text votes on 64 bits: its hash says up or down for each bit, its weight how
much.  Similar texts agree in most bits.

The search finds every fingerprint within a Hamming radius without comparing all pairs.
Cut 64 bits into ``radius + free`` blocks: two fingerprints within the radius agree in at
least ``free`` of them.  One table per choice of ``free`` blocks moves those to the front and
uses them as the key, so each pair within the radius meets in some table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import Rolling, find_words, mix, slices
from txnflow.llm.joins import join_evenly
from txnflow.session import ensure_checkpoint_dir

TERM_WORDS = 2
TILE = 4096
_STEP = 256


def simhash(texts: pa.Array, width: int = TERM_WORDS) -> np.ndarray:
    """Fingerprint of every text, as unsigned 64-bit integers; zero if it has no word.

    Terms are single words and runs of up to ``width`` words, in lower case for A-Z.  A
    term's weight is its number of occurrences, so each occurrence casts a vote of one.
    """
    words = find_words(texts, lower=True)
    n, text = len(words.start), words.text_of()
    votes = np.zeros((len(texts), 64), np.int64)
    rolling, at = Rolling(words.hashes(), 0xD1342543DE82EF95), np.arange(n)
    total = np.zeros(len(texts), np.int64)
    for k in range(1, width + 1):
        start = at[: max(0, n - k + 1)]
        start = start[text[start] == text[start + k - 1]]
        hashes = mix(rolling.spans(start, start + k) + np.uint64(k))
        count = np.bincount(text[start], minlength=len(texts))
        first = np.append(0, np.cumsum(count))
        total += count
        for d in np.flatnonzero(count):
            for a in range(first[d], first[d + 1], 1 << 14):
                b = min(a + (1 << 14), first[d + 1])
                bits = np.unpackbits(hashes[a:b].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                votes[d] += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > total[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, scaled so that unrelated texts, half of whose bits agree, get about 0."""
    return np.maximum(0.0, 1 - np.bitwise_count(a ^ b) / 32)


def _in_tables(rows: DataFrame, radius: int, free: int) -> DataFrame:
    """The distinct fingerprints in ``rows``, each once in every ``table``, with its ``key`` there."""
    blocks = radius + free
    tables = []
    for chosen in itertools.combinations(_block_masks(blocks), free):
        signed = int(np.uint64(sum(chosen)).view(np.int64))
        tables.append(F.struct(F.lit(len(tables)).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long")).alias("key")))
    rows = rows.select("fingerprint").where("fingerprint is not null").distinct()
    return rows.select("fingerprint", F.explode(F.array(*tables)).alias("at")).select("fingerprint", "at.table", "at.key")


def _block_masks(blocks: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(1 << after) - (1 << at) for at, after in itertools.pairwise(edges)]


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, free: int = 2) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both inputs have a long column ``fingerprint``; repeats count once and nulls never match.
    Returns ``query``, ``fingerprint`` and ``bits``.  More ``free`` blocks mean longer keys,
    so smaller buckets, but more tables.
    """
    bits = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))).alias("bits")
    asked = _in_tables(queries, radius, free).withColumnRenamed("fingerprint", "query")
    pairs = asked.join(_in_tables(table, radius, free), ["table", "key"])
    return pairs.select("query", "fingerprint", bits).where(F.col("bits") <= radius).distinct()


def _count_close(radius: int, free: int):
    """Count, for two tiles of one bucket or for one with itself, what is near each fingerprint.

    A pair may share buckets of several tables.  It counts in the first of them only, the one
    for the first ``free`` blocks in which the two agree.
    """
    masks = _block_masks(radius + free)
    tables = list(itertools.combinations(range(len(masks)), free))

    def count(left: np.ndarray, right: np.ndarray, table: int) -> np.ndarray:
        chosen = tables[table]
        earlier = [np.uint64(masks[i]) for i in range(chosen[-1]) if i not in chosen]
        near = np.zeros(len(left), np.int64)
        for at in range(0, len(left), _STEP):
            apart = left[at : at + _STEP, None] ^ right[None, :]
            close = (np.bitwise_count(apart) <= radius) & (apart != 0)
            for mask in earlier:
                close &= (apart & mask) != 0
            near[at : at + _STEP] = close.sum(axis=1)
        return near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for table, left, right in zip(*(batch.column(i) for i in range(3))):
                own = left.values.to_numpy()
                near = count(own.view(np.uint64), right.values.to_numpy().view(np.uint64), table.as_py())
                found.append(own[near > 0])
                counts.append(near[near > 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(counts))], ["fingerprint", "near"])

    return run


def count_within_radius(fingerprints: DataFrame, radius: int = 3, free: int = 1, tile: int = TILE) -> DataFrame:
    """How many other fingerprints differ from each in at most ``radius`` bits.

    Takes a long column ``fingerprint``, in which repeats count once and nulls don't; returns it
    with ``near``, for those that have any.  Pairs are counted where they are found and never
    become rows.  Buckets of more than ``tile`` fingerprints are cut into tiles, which meet each
    other in different tasks.
    """
    keyed = _in_tables(fingerprints, radius, free)
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / tile)
    dealt = join_evenly(keyed, sizes, ["key", "table"]).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    tiles = dealt.groupBy("table", "key", "parts", "part").agg(F.collect_list("fingerprint").alias("tile")).checkpoint()
    alone = tiles.where("parts = 1").select("table", F.col("tile").alias("left"), F.col("tile").alias("right"))
    cut = tiles.where("parts > 1").select("table", "key", "tile")
    met = cut.withColumnRenamed("tile", "left").join(cut.withColumnRenamed("tile", "right"), ["table", "key"]).select("table", "left", "right")
    met = met.repartition(F.xxhash64("left", "right"))
    return alone.union(met).mapInArrow(_count_close(radius, free), "fingerprint long, near long").groupBy("fingerprint").agg(F.sum("near").alias("near"))


def with_next_text(documents: DataFrame, id_column: str, text_column: str, parts: int | None = None) -> DataFrame:
    """Deal documents into id ranges, each closed by a copy of the document that follows it.

    Returns ``part``, ``id``, ``text`` and ``guest``, dealt out by ``part`` and sorted by id
    with the guest last, so that a task sees each document's successor by id.  The last
    range is followed by the first document.  Null ids come first.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    steps = [i / parts for i in range(1, parts)]
    edges = sorted(set(rows.approxQuantile("id", steps, 0.1 / parts))) if steps else []
    part = sum([(F.coalesce("id", F.lit(-(1 << 63))) > int(e)).cast("int") for e in edges], F.lit(0))
    rows = rows.select(part.alias("part"), "id", "text", F.xxhash64("id", "text").alias("key"))
    # one entry per range: the document it begins with, and the range before, which gets a copy
    heads = sorted((r.part, r.head.key) for r in rows.groupBy("part").agg(F.min(F.struct("id", "key")).alias("head")).collect())
    before = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    wanted = F.broadcast(spark.createDataFrame(before, "key long, before int"))
    guests = rows.join(wanted, "key").select(F.col("before").alias("part"), "id", "text", "key", F.lit(True).alias("guest"))
    both = rows.withColumn("guest", F.lit(False)).union(guests)
    return both.repartition(parts, "part").sortWithinPartitions("part", "guest", "id", "key").select("part", "id", "text", "guest")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each document its successor's text, then fingerprint it, its edited text and the successor."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        for part in slices(batch, 2):
            rows = part if held is None else pa.concat_batches([held, part])
            held = rows.slice(rows.num_rows - 1)
            if rows.num_rows > 1:
                yield _compare_next(rows)


def _compare_next(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Results for every row but the last that is no guest."""
    texts = rows.column(2).to_pylist()
    edited = []
    for text, after in itertools.pairwise(texts):
        cut = len(text) // 4
        edited.append(text[: len(text) - cut] + after[:cut])
    prints = simhash(rows.column(2))
    others = simhash(pa.array(edited, pa.string()))
    own = prints[:-1]
    out = pa.RecordBatch.from_arrays(
        [
            rows.column(1).slice(0, len(own)), pa.array([len(t) for t in texts[:-1]], pa.int64()), pa.array(edited, pa.string()),
            pa.array(own.view(np.int64)), pa.array(others.view(np.int64)),
            pa.array(likeness(own, others)), pa.array(likeness(own, prints[1:])),
        ],
        ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
    return out.filter(pc.invert(rows.column(3).slice(0, len(own))))


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Show how well fingerprints hold up: compare each document with an edited copy of itself.

    The edit replaces the last quarter of a text by the beginning of the next document by
    id; after the last comes the first.  Returns the id, ``n_chars``, the ``edited`` text,
    both fingerprints (as longs), and how like the document's own fingerprint the edited one
    (``near_edited``) and the next document's (``near_next``) are, from 0 to 1.

    Null texts count as empty; texts without words have fingerprint zero.  Rows with equal
    ids are ordered by a hash of their text, and null ids come first.
    """
    rows = with_next_text(documents, id_column, text_column)
    schema = "id long, n_chars long, edited string, fingerprint long, edited_fingerprint long, near_edited double, near_next double"
    return rows.mapInArrow(_edited, schema).withColumnRenamed("id", id_column)


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, how like they are, and how many
    other fingerprints in the corpus are within three bits of the document's (``n_near``)."""
    ensure_checkpoint_dir(spark)
    rows = fingerprint_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited").checkpoint()
    near = count_within_radius(rows).withColumnRenamed("fingerprint", "found")
    rows = rows.join(near, F.col("fingerprint") == F.col("found"), "left")
    digits = [F.lower(F.lpad(F.hex(c), 16, "0")).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    n_near = F.coalesce("near", F.lit(0).cast("long")).alias("n_near")
    return rows.select("doc_id", "n_chars", "edited_sha256", *digits, "near_edited", "near_next", n_near)
