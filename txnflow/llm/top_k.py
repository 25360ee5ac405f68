"""Exact top-k search by inner product with two cover trees.

Candidates lie in blocks, queries in groups.  For each pair of them, both sides are
indexed by a tree whose nodes have a centre and a covering radius.  For a query node with
centre ``q`` and radius ``a``, and a data node with centre ``p`` and radius ``b``, no inner
product between them exceeds ``q.p + a|p| + b|q| + ab``.  If that is below the worst k-th
score that any query under the node has so far, the whole pair of nodes is skipped.  The
most promising data nodes come first, so that those scores rise early.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_ROWS = 8192
GROUP_ROWS = 2048
_LEAF = 128
_FANOUT = 16
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A ball around ``centre`` that holds the points ``rows``; a leaf has no ``children``."""

    rows: np.ndarray
    centre: np.ndarray
    norm: float
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Index points from the top down.

    Each new child centre is the point farthest from those chosen, until balls of half the
    node's radius cover all of its points.  ``_FANOUT`` bounds the children where points are
    too spread for that; their radii are measured, so bounds hold in any case.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = rows[0] if centre is None else centre
    own = points[rows]
    far = np.sqrt(((own - points[centre]) ** 2).sum(axis=1))
    node = Node(rows, points[centre], float(np.sqrt((points[centre] ** 2).sum())), float(far.max(initial=0)), [])
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    centres, nearest, owner = [centre], far, np.zeros(len(rows), np.int64)
    while len(centres) < _FANOUT and nearest.max() > node.radius / 2:
        new = int(nearest.argmax())
        away = np.sqrt(((own - own[new]) ** 2).sum(axis=1))
        owner[away < nearest] = len(centres)
        nearest = np.minimum(nearest, away)
        centres.append(rows[new])
    node.children = [cover_tree(points, rows[owner == i], c) for i, c in enumerate(centres)]
    return node


class Search:
    """Best candidates of every query in one group, from one block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.query_ids, self.queries, self.ids, self.points = query_ids, queries, ids[order], points[order]
        # score and place in one number: of equal scores, the smaller id ranks higher
        self.best = np.full((len(queries), k), _NONE)
        self.block = len(ids)
        self._visit(cover_tree(self.queries), cover_tree(self.points))

    def _bound(self, query: Node, data: Node) -> float:
        most = float(query.centre @ data.centre) + query.radius * data.norm + data.radius * query.norm + query.radius * data.radius
        return most + 1e-9 * (query.norm + query.radius) * (data.norm + data.radius) + 1e-9

    def _visit(self, query: Node, data: Node) -> None:
        worst = int(self.best[query.rows, 0].min())
        if worst > _NONE and self._bound(query, data) < -(-worst // self.block):
            return
        if data.children:
            for child in sorted(data.children, key=lambda x: -self._bound(query, x)):
                for part in query.children or [query]:
                    self._visit(part, child)
        elif query.children:
            for part in query.children:
                self._visit(part, data)
        else:
            self._score(query.rows, data.rows)

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = np.rint(self.queries[queries] @ self.points[rows].T).astype(np.int64) * self.block - rows
        scores[self.query_ids[queries][:, None] == self.ids[rows][None, :]] = _NONE
        both = np.concatenate([self.best[queries], scores], axis=1)
        k = self.best.shape[1]
        self.best[queries] = np.sort(np.partition(both, both.shape[1] - k, axis=1)[:, -k:], axis=1)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, candidate ids and scores of all that was found."""
        query, rank = np.nonzero(self.best > _NONE)
        found = self.best[query, rank]
        score = -(-found // self.block)
        return self.query_ids[query], self.ids[score * self.block - found], score


def _pack(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    points = np.array(rows["vector"].tolist(), np.float64)
    return pd.DataFrame({"size": [keys[0]], "part": [keys[1]], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "points": [points.tobytes()]})


def _tiles(rows: DataFrame, parts: int) -> DataFrame:
    keyed = rows.select("id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    return keyed.groupBy("size", "part").applyInPandas(_pack, "size int, part long, ids binary, points binary")


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrices = [np.frombuffer(row[c], np.float64).reshape(-1, row["size"]) for c in ("queries", "points")]
                ids = [np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids")]
                found = Search(ids[0], matrices[0], ids[1], matrices[1], k).results()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    return search


def top_k(queries: DataFrame, data: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product with each query.

    Components count as ``floor(scale * x)``, so scores are integers; they are exact while
    below 2**49.  Returns ``query_id``, ``rank`` from 1, the id and ``score``; equal scores
    go by id.  A query never finds rows with its own id.

    Rows with a null id, a null vector, or null or non-finite components take no part.  Rows
    that repeat an id count once, with the least of their vectors.  Vectors only meet others
    of their length.  Fewer than ``k`` candidates give fewer rows.
    """

    def clean(rows: DataFrame) -> DataFrame:
        x = F.col(vector_column).cast("array<double>")
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        rows = rows.where(F.col(id_column).isNotNull() & (F.size(x) > 0) & finite)
        whole = F.transform(x, lambda v: F.floor(v * scale))
        return rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))

    data, queries = clean(data), clean(queries)
    blocks, groups = data.count() // BLOCK_ROWS + 1, queries.count() // GROUP_ROWS + 1
    every = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("part")
    asked = _tiles(queries, groups).select("size", F.col("ids").alias("query_ids"), F.col("points").alias("queries"), every)
    pairs = _tiles(data, blocks).join(asked, ["size", "part"])
    # each pair is much work, so none should share a task with others for being small
    pairs = pairs.repartition(min(blocks * groups, 10_000), "part", F.xxhash64("query_ids"))
    found = pairs.mapInArrow(_search(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")).alias("rank")
    return found.select("query_id", rank, F.col("id").alias(id_column), "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every vector whose id is divisible by 100."""
    data = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k(data.where("vec_id % 100 = 0"), data)
