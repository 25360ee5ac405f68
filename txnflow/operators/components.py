"""Connected components of the conflict graph of transfers.

Two transfers are linked when they share an account and one commits while the
other is open (between its read and its commit).  A decision about one transfer
can only influence transfers in its component, so component sizes bound how far
a verdict can travel.

Links are never enumerated pair by pair.  On one key, the transfers committing
inside a transfer's open interval form a contiguous run in commit order that
ends at (or just past) the transfer itself, so chaining each commit to the next
one in commit order, whenever some interval spans both, yields the same
components with at most one edge per access.  Whether an interval spans the pair
``(c_i, c_next)`` is an as-of question: the greatest commit time among intervals
that were read by ``c_i``.  Both steps are ordered passes per key that split hot
keys (see ``txnflow.functions.prefix``).

Components are then found with the alternating large-star / small-star rounds
of Kiveris et al. (2014), each a few joins and aggregations over the edge list,
checkpointed every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.prefix import running
from txnflow.operators.transfers import kept_transfers
from txnflow.session import Materializer, ensure_checkpoint_dir


def conflict_edges(kept: DataFrame) -> DataFrame:
    """Undirected edges (a, b), a > b, with the same components as the conflict graph."""
    acc = kept.select(
        "txn_id", F.explode(F.array("source", "target")).alias("key"), "read_ms", "commit_ms"
    )
    # next access of the key in commit order: a running minimum over the reversed order
    nxt = running(
        acc.withColumn("_neg", -F.col("commit_ms")),
        "key",
        [F.col("_neg"), F.col("txn_id").desc()],
        "_neg",
        F.struct(F.col("commit_ms").alias("c"), F.col("txn_id").alias("t")),
        "_next",
        how="min",
        include_current=False,
    ).drop("_neg")
    # greatest commit time among intervals of the key that were open by c_i
    intervals = acc.select(
        "key",
        F.col("read_ms").alias("_time"),
        F.lit(0).alias("_kind"),
        F.col("commit_ms").alias("_cand"),
        F.lit(None).cast("string").alias("txn_id"),
        F.lit(None).cast("struct<c:bigint,t:string>").alias("_next"),
    )
    queries = nxt.select(
        "key",
        F.col("commit_ms").alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_cand"),
        "txn_id",
        "_next",
    )
    spans = running(
        intervals.unionByName(queries),
        "key",
        ["_time", "_kind"],
        "_time",
        F.col("_cand"),
        "_reach",
        how="max",
        include_current=True,
    ).filter(F.col("_kind") == 1)
    linked = spans.filter(F.col("_next").isNotNull() & (F.col("_reach") >= F.col("_next.c")))
    return (
        linked.select(F.col("txn_id").alias("x"), F.col("_next.t").alias("y"))
        .filter(F.col("x") != F.col("y"))
        .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = d.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return out.filter(F.col("x") != F.col("y")).select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # edges point from the larger id to the smaller; N(u) = smaller neighbours of u
    m = e.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    out = (
        e.select(F.col("a").alias("u"), F.col("b").alias("v"))
        .join(m, "u")
        .select(F.col("v").alias("x"), F.col("m").alias("y"))
        .unionByName(m.select(F.col("u").alias("x"), F.col("m").alias("y")))
    )
    return out.filter(F.col("x") != F.col("y")).select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")
    ).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a leaf to a root: no small end is a large end
    elsewhere, and no large end has two small neighbours."""
    chained = e.alias("p").join(e.alias("q"), F.col("p.b") == F.col("q.a"), "left_semi").limit(1).count()
    if chained:
        return False
    forked = e.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count()
    return forked == 0


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id of each vertex's connected component."""
    ensure_checkpoint_dir(vertices.sparkSession)
    keep = Materializer(vertices.sparkSession, "components")
    e = keep(edges)
    while not _is_star_forest(e):
        e = keep(_small_star(_large_star(e)))
    return vertices.join(e.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def conflict_components(transfers: DataFrame) -> DataFrame:
    """Each kept transfer with its component (smallest txn_id in it) and the size."""
    kept = kept_transfers(transfers)
    labels = components(kept.select(F.col("txn_id").alias("id")).distinct(), conflict_edges(kept))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("txn_id"), "component", "size")
