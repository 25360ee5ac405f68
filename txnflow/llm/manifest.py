"""A Merkle manifest: one digest for a whole corpus, and a proof for each document in it.

Each part of the corpus (a language, say) has a tree over its documents in order of id; the
parts' roots, in order of name, are the leaves of one more tree.  In every tree, runs of eight
nodes are hashed to one until a single node is left.

Nothing sorts the documents to find their places.  Each part keeps a bitmap of its ids, of
which only 64-bit words with a bit set exist.  A directory gives the number of documents before
each word, and the set bits below a document's own complete its rank, which is its place.

Places then say where a node belongs: arrays of up to ``SPAN`` slots are filled by key and
hashed four levels at once, so that even billions of documents take three or four rounds.  On the
way back down each node gets the siblings that lie on its way to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.session import ensure_checkpoint_dir

RUN = 8
LEVELS = 4
SPAN = RUN**LEVELS
WORDS_PER_PAGE = 1024
TAMPERED = 3
STEP = "array<struct<before:string,after:string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(values: list[Column]) -> Column:
    """SHA-256, in hex, of values that can't run into each other: ``-`` for null, else the
    number of bytes, a colon and the value."""
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*fields), 256)


def rank_by_id(leaves: DataFrame) -> DataFrame:
    """Add ``slot``, the number of leaves of the same ``part`` with a smaller ``id``, and
    ``size``, the number of leaves of the part.

    Leaves that share an id, or have none, are set apart and ordered by ``leaf``; null ids come first.
    """
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(F.lit(63)).cast("int")
    leaves = leaves.withColumn("word", F.coalesce(word, F.lit(-(1 << 60)))).withColumn("bit", bit)
    words = leaves.groupBy("part", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count("*").alias("n"))
    words = words.withColumn("page", F.floor(F.col("word") / WORDS_PER_PAGE)).checkpoint()
    pages = words.groupBy("part", "page").agg(F.sum("n").alias("in_page"))
    of_part = Window.partitionBy("part")
    pages = pages.select("part", "page", (F.sum("in_page").over(of_part.orderBy("page")) - F.col("in_page")).alias("first"), F.sum("in_page").over(of_part).alias("size"))
    within = F.sum("n").over(Window.partitionBy("part", "page").orderBy("word")) - F.col("n")
    directory = words.withColumn("within", within).join(pages, ["part", "page"]).select(
        "part", "word", "bits", "size", (F.col("first") + F.col("within")).alias("before"), F.coalesce(F.bit_count("bits") < F.col("n"), F.lit(True)).alias("shared")
    )
    found = leaves.join(directory, ["part", "word"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    in_order = F.row_number().over(Window.partitionBy("part", "word").orderBy(F.asc_nulls_first("id"), "leaf")) - 1
    apart = found.where("shared").withColumn("slot", F.col("before") + in_order)
    whole = found.where("not shared").withColumn("slot", F.col("before") + below)
    return whole.unionByName(apart).drop("word", "bit", "bits", "before", "shared")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The levels above some slots of a tree that has ``size`` nodes at their level, until one
    node stands for them all.  A tree of one node has no further level."""
    out = [nodes]
    while size > 1 and len(out) <= LEVELS:
        nodes = [_hash("".join(nodes[i : i + RUN])) for i in range(0, len(nodes), RUN)]
        size = -(-size // RUN)
        out.append(nodes)
    return out


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each slot array to its one node, which has the array's number as its slot."""
    for batch in batches:
        part, number, size, slots = batch.columns
        tops = [_levels(nodes, n)[-1][0] for nodes, n in zip(slots.to_pylist(), size.to_pylist())]
        sizes = [-(-n // SPAN) for n in size.to_pylist()]
        yield pa.RecordBatch.from_arrays([part, number, pa.array(sizes, pa.int64()), pa.array(tops, pa.string())], ["part", "slot", "size", "node"])


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each slot of an array its siblings on the way to the root: those inside the array,
    then those on the array's own way."""
    for batch in batches:
        for i in range(batch.num_rows):
            part, number, size, rest, subroot = (c[i].as_py() for c in batch.columns[:5])
            slots = batch.column(5)[i].values
            levels = _levels(slots.field("node").to_pylist(), size)
            paths = []
            for at in range(len(slots)):
                path = []
                for level in levels[:-1]:
                    run = at // RUN * RUN
                    path.append({"before": "".join(level[run:at]), "after": "".join(level[at + 1 : run + RUN])})
                    at //= RUN
                paths.append(path + rest)
            same = [pa.array([x] * len(slots), pa.string()) for x in (part, subroot)]
            numbers = pa.array(range(number * SPAN, number * SPAN + len(slots)), pa.int64())
            yield pa.RecordBatch.from_arrays([*same, numbers, pa.array(paths, _PATH), slots.field("row")], ["part", "subroot", "slot", "path", "row"])


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees up to their roots.  ``nodes`` has ``part``, ``slot``, ``size`` and ``node``, and in
    ``row`` what belongs to the node.  Returns the slot arrays of each round, and the roots."""
    rounds = []
    while True:
        slots = F.array_sort(F.collect_list(F.struct("slot", "node", "row"))).alias("slots")
        keyed = nodes.groupBy("part", F.floor(F.col("slot") / SPAN).alias("number"))
        rounds.append(keyed.agg(F.first("size").alias("size"), slots).checkpoint())
        tops = rounds[-1].select("part", "number", "size", "slots.node").mapInArrow(_climb, "part string, slot long, size long, node string").checkpoint()
        if tops.where("size > 1").isEmpty():
            return rounds, tops
        nodes = tops.withColumn("row", F.struct("slot"))


def _paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The siblings of every first node, given those of each tree's root in ``tops``: ``part``,
    ``number`` (zero), ``rest`` and ``subroot``."""
    for arrays in reversed(rounds):
        row = arrays.schema["slots"].dataType.elementType["row"].dataType.simpleString()
        joined = arrays.join(tops, ["part", "number"]).select("part", "number", "size", "rest", "subroot", "slots")
        nodes = joined.mapInArrow(_descend, f"part string, subroot string, slot long, path {STEP}, row {row}")
        tops = nodes.select("part", F.col("slot").alias("number"), F.col("path").alias("rest"), "subroot")
    return nodes


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves``: ``part`` (string), ``id`` (long) and ``leaf`` (hex digest).

    Adds to their columns ``subroot`` (of the part's tree), ``root`` (of all) and ``path``: for
    each level from the leaf to the root, the digests ``before`` and ``after`` the node in its
    run, joined.  :func:`fold_path` recomputes the root from a leaf and its path.

    A null part is a part of its own, the first.  Rows that repeat have a leaf each.  An empty
    table gives none.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    own = F.struct(*leaves.columns).alias("own")
    # a name that is never null, and keeps the order of names
    name = F.coalesce(F.concat(F.lit("="), "part"), F.lit("")).alias("part")
    # kept, so that texts are read and hashed once only
    ranked = rank_by_id(leaves.select(name, "id", "leaf", own).checkpoint())
    rounds, subroots = _build(ranked.select("part", "slot", "size", F.col("leaf").alias("node"), F.col("own").alias("row")))
    # one row for each part, so one task can number them
    place = (F.row_number().over(Window.orderBy("part")) - 1).cast("long").alias("slot")
    names = subroots.select(F.lit("").alias("part"), place, F.count("*").over(Window.partitionBy()).alias("size"), "node", F.struct("part", "node").alias("row"))
    root_rounds, root = _build(names)
    root = root.first()
    top = root_rounds[0].select("part", F.lit(0).cast("long").alias("number"), F.array().cast(STEP).alias("rest"), F.lit("").alias("subroot")).distinct()
    tops = _paths(root_rounds, top).select("row.part", F.lit(0).cast("long").alias("number"), F.col("path").alias("rest"), F.col("row.node").alias("subroot"))
    return _paths(rounds, tops).select("row.*", "subroot", F.lit(root and root.node).alias("root"), "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proven_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the documents by language, tried on copies of which some were tampered with.

    The tampering turns capital letters of every third document, by checksum of its id, to
    lower case.  A copy is verified if its digest still leads to the root.
    """
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    leaves = documents.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), digest([*others, F.col("text")]).alias("leaf"), F.when(chosen, digest([*others, lower])).alias("changed"))
    proven = merkle_manifest(leaves)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = proven.withColumn("folded_root", fold_path(F.coalesce("changed", "leaf"), F.col("path")))
    return folded.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
