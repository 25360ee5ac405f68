"""Mix the sources of a corpus to target weights, in blocks of equal length.

1. The documents of a source are laid end to end and cut into blocks of ``BLOCK_WORDS`` words.
2. Each source gets as many places in the output as its target asks for.  Output shards draw
   their share of every source's places from a multinomial distribution, under totals that
   stay exact: a binary tree over the shards splits the places, so each shard finds its own
   counts in a few draws and no list of shards exists anywhere.
3. A source's places number its blocks through a pseudorandom permutation, a new one each
   time all blocks were used.  No block is thus used again before all others were.
4. Places and blocks are joined by block number.

Everything follows from the seed and the documents, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.arrays import find_words, mix, slices
from txnflow.session import ensure_checkpoint_dir

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
STREAM_WORDS = 1 << 18
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2


def target_words(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MOST_REPEATS) -> np.ndarray:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and the excess is reshared."""
    limit = most * sizes.astype(float)
    target = np.zeros(len(sizes))
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        left = total - limit[~open_].sum()
        share = np.where(open_, left * weights / weights[open_].sum(), limit)
        over = open_ & (share > limit)
        target = np.where(over, limit, share)
        if not over.any():
            break
        open_ &= ~over
    return target


def permute(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of ``range(size)`` for each seed: a Feistel network over the
    next even number of bits, applied again while its result lies outside."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(4):
            left, right = right, left ^ (mix(right + mix(seed[todo] + np.uint64(step))) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def shard_places(places: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first place and the number of places of every source in one output shard."""
    low, high, first, have = 0, shards, np.zeros_like(places), places
    while high - low > 1:
        middle = (low + high) // 2
        total = int(have.sum())
        wanted = total * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        part = np.minimum(rng.multinomial(wanted, have / max(total, 1)), have) if total else have
        while (short := wanted - int(part.sum())) > 0:
            room = have - part
            part = part + np.minimum(rng.multinomial(short, room / room.sum()), room)
        if shard < middle:
            high, have = middle, part
        else:
            low, first, have = middle, first + part, have - part
    return first, have


@dataclass
class Mix:
    """``documents``: ``row`` key, id, source, size, source_size and target of every document.
    ``pieces``: the words ``start`` to ``end`` of a ``row`` that stand at a ``place`` of an
    output ``shard``."""

    documents: DataFrame
    pieces: DataFrame


def _row_key(id_column: str, text_column: str, source_column: str) -> Column:
    return F.xxhash64(id_column, source_column, text_column)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 3):
            size = np.diff(find_words(part.column(3)).first)
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(size)], ["row", "id", "source", "size"])


def _fill_places(places: np.ndarray, blocks: np.ndarray, shards: int, seed: int):
    """For every output shard: which block of which source stands at each of its places."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, count = shard_places(places, shard, shards, seed)
                number = np.repeat(np.arange(len(places)), count)
                turn = np.arange(len(number)) + np.repeat(first - (np.cumsum(count) - count), count)
                size = blocks[number]
                keys = mix((number * 1024 + turn // size + seed * 7919).astype(np.uint64))
                block = permute(turn % size, size, keys)
                place = np.random.default_rng([seed, shard]).permutation(len(number))
                columns = [np.full(len(number), shard), place, number, block]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "place", "number", "block"])

    return fill


def plan_mix(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, block: int = BLOCK_WORDS, seed: int = 17,
) -> Mix:
    """Decide which words of which document go where in the mix.

    Sources, ordered by code point with null last, weigh ``weights``, repeated as needed, and
    together get ``share`` times all words; :func:`target_words` says how.  The driver holds
    one entry per source, nothing per document.

    A null text has no words.  Rows that repeat exactly are one document; a repeated id with
    another text is not.  Only the three named columns are read.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    key = _row_key(id_column, text_column, source_column).alias("row")
    rows = documents.select(key, F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"), F.col(text_column).alias("text"))
    sizes = rows.mapInArrow(_count_words, "row long, id long, source string, size long").dropDuplicates(["row"]).checkpoint()

    totals = {r.source: r.size for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(n for n in totals if n is not None) + [None] * (None in totals)
    size = np.array([totals[n] for n in names], np.int64)
    target = target_words(size, np.resize(weights, len(names)).astype(float), share * size.sum())
    table = [(n, i, int(s), float(t), int(s) // STREAM_WORDS + 1) for i, (n, s, t) in enumerate(zip(names, size, target))]
    sources = spark.createDataFrame(table, "name string, number int, source_size long, target double, streams long")

    # a source is many streams of documents laid end to end, so that no task gets all of it
    laid = sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    laid = laid.withColumn("stream", F.pmod("row", "streams"))
    before = Window.partitionBy("number", "stream").orderBy("row")
    laid = laid.withColumn("from", F.sum("size").over(before) - F.col("size")).checkpoint()
    streams = laid.groupBy("number", "stream").agg(F.ceil(F.sum("size") / block).alias("blocks"))
    order = Window.partitionBy("number").orderBy("stream")
    streams = streams.withColumn("first", F.sum("blocks").over(order) - F.col("blocks")).checkpoint()

    counts = {r.number: r.blocks for r in streams.groupBy("number").agg(F.sum("blocks").alias("blocks")).collect()}
    blocks = np.array([max(1, counts[i]) for i in range(len(names))], np.int64)
    wanted = np.rint(target / np.maximum(size / blocks, 1e-9)).astype(np.int64)
    places = np.minimum(wanted, MOST_REPEATS * blocks) * (size > 0)
    shards = -(-int(places.sum()) // SHARD_BLOCKS)
    placed = spark.range(0, shards, 1, max(1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    placed = placed.mapInArrow(_fill_places(places, blocks, shards, seed), "shard long, place long, number long, block long")

    nth = F.explode(F.expr(f"sequence(`from` div {block}, (`from` + size - 1) div {block})")).alias("nth")
    parts = laid.where("size > 0").select("row", "number", "stream", "from", "size", nth)
    parts = parts.join(streams.select("number", "stream", "first"), ["number", "stream"]).select(
        "row", F.col("number").cast("long").alias("number"), (F.col("first") + F.col("nth")).alias("block"),
        F.greatest(F.lit(0), F.col("nth") * block - F.col("from")).alias("start"),
        F.least("size", (F.col("nth") + 1) * block - F.col("from")).alias("end"),
    )
    # Spark takes the places for few, as they come from a short range, and would broadcast them
    pieces = placed.join(parts.hint("merge"), ["number", "block"]).select("shard", "place", "row", "start", "end")
    return Mix(laid.select("row", "id", "source", "size", "source_size", "target"), pieces)


def _cut_pieces(column: int):
    """Replace the text by each wanted piece of it; the last column lists the pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                words = find_words(part.column(column))
                data = words.data.tobytes()
                row, shard, place, text = [], [], [], []
                for i, pieces in enumerate(part.column(part.num_columns - 1).to_pylist()):
                    for piece in pieces:
                        a, b = words.first[i] + piece["start"], words.first[i] + piece["end"] - 1
                        text.append(data[words.start[a] : words.end[b]].decode())
                        row.append(i)
                        shard.append(piece["shard"])
                        place.append(piece["place"])
                columns = [c.take(pa.array(row, pa.int64())) for c in part.columns[:-1]]
                columns[column] = pa.array(text, pa.string())
                names = [f"c{i}" for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(shard, pa.int64()), pa.array(place, pa.int64())], [*names, "shard", "place"])

    return cut


def mixed_texts(documents: DataFrame, plan: Mix, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix itself: the columns of ``documents``, one row per piece, its words as the text.

    White space inside a piece stays as it was.  Shards come in order of place, each within
    one partition.
    """
    fields = documents.schema.fields
    listed = F.collect_list(F.struct("shard", "place", "start", "end")).alias("pieces")
    named = documents.select(*[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(fields)], _row_key(id_column, text_column, source_column).alias("row"))
    joined = named.dropDuplicates(["row"]).join(plan.pieces.groupBy("row").agg(listed), "row").drop("row")
    schema = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(fields)) + ", shard long, place long"
    cut = joined.mapInArrow(_cut_pieces(documents.columns.index(text_column)), schema)
    return cut.repartition("shard").sortWithinPartitions("shard", "place").drop("shard", "place").toDF(*documents.columns)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many of its words the mix takes."""
    plan = plan_mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
    taken = plan.pieces.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    return plan.documents.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
