"""Connected components over links held in tables and in arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the given links connect: each node with the least of its group."""
    if not len(a):
        return a, b
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        # hook the groups of both ends, not just the ends, to the smaller label
        np.minimum.at(label, before[a], least)
        np.minimum.at(label, before[b], least)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            break
    far = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[label[far]], nodes[far]


def _spread_links(batches):
    """Replace the links in a batch by fewer that connect the same nodes."""
    for batch in batches:
        a, b = spanning_links(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node of its component) for every node of the
    links ``a``, ``b`` (longs).

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until nothing
    changes, which takes about as many rounds as the logarithm of the longest path.  Each
    node finds its least neighbour by a partial aggregate, so no task gathers the
    neighbours of a node.  Every round is written to the checkpoint folder.
    """
    links = links.mapInArrow(_spread_links, "a long, b long").where("a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = _star(both.where("other > node"), least)
        small = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        links = _star(large.toDF("node", "other"), small, own=True).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select("b").distinct()
            return links.toDF("node", "component").union(roots.select("b", "b"))
        seen = state


def _star(links: DataFrame, least: DataFrame, own: bool = False) -> DataFrame:
    """Link the neighbours of each node, and the node itself if ``own``, to the least of them."""
    least = least.withColumnRenamed("node", "key")
    pairs = links.join(least, F.col("node") == F.col("key")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    if own:
        pairs = pairs.union(least.select("key", "least"))
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
