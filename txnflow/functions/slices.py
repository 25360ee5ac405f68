"""Serial rules over a long log, applied to many slices of time at once.

A rule that takes transactions one by one, and remembers something about each key, looks
serial: what a transaction meets depends on all before it.  Here the log is cut into slices
of commit time that are judged at the same time, each starting from what earlier ones are
thought to leave behind.  Slices for which that turns out to be something else are judged
again, until none is.  As results soon stop depending on what was far before them, a few
repeats are enough; and as the first slice judged again is always right afterwards, the
repeats end for any log.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.session import Materializer

JOINED_SLICES = 32


def judge_in_slices(
    rows: DataFrame,
    count: int,
    slice_rows: int,
    judge: Callable[[pd.DataFrame], pd.DataFrame],
    result: str,
    left: Column,
    unjudged: dict[str, Column],
    keep: Materializer,
) -> tuple[DataFrame, int]:
    """Judge ``rows`` (``commit_ms``, ``key`` and more; ``count`` in all) in slices of about
    ``slice_rows`` rows.

    ``judge`` gets the rows of a slice in any order, with ``slice`` and ``incoming`` added, and
    returns the columns of ``result``, which must include ``slice`` and ``key``.  ``left`` is an
    aggregate over those columns that says what a slice leaves behind for a key; the greatest of
    all earlier slices is the next one's ``incoming``.  ``unjudged`` makes the columns of
    ``result`` that ``rows`` lack, for a first guess.  Returns the result and the repeats.

    With each repeat, two neighbouring slices become one, up to ``JOINED_SLICES``, so what
    travels far crosses few borders.
    """
    names = [field.split()[0] for field in result.split(", ")]
    # a range partition is a slice; equal commit times stay together
    sliced = keep(rows.repartitionByRange(max(1, -(-count // slice_rows)), "commit_ms").withColumn("slice", F.spark_partition_id()))
    judged = sliced.withColumns(unjudged).select(*names)
    width, assumed, repeats = 1, None, 0

    def stretch() -> Column:
        return F.floor(F.col("slice") / width).alias("stretch")

    def incoming() -> DataFrame:
        per_key = judged.groupBy(stretch(), "key").agg(left.alias("left"))
        earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        found = per_key.select("stretch", "key", F.max("left").over(earlier).alias("incoming"))
        if assumed is not None:
            was = assumed.withColumnRenamed("incoming", "was")
            found = found.join(was, ["stretch", "key"]).withColumn("changed", ~F.col("incoming").eqNullSafe(F.col("was"))).drop("was")
        return keep(found)

    while True:
        found = incoming()
        again, others = sliced, None
        if assumed is not None:
            changed = [r.stretch for r in found.where("changed").select("stretch").distinct().collect()]
            found = found.drop("changed")
            if not changed:
                return judged, repeats
            if width < JOINED_SLICES:
                width, changed = 2 * width, sorted({c // 2 for c in changed})
                # into two neighbours comes what came into the first of them that has the key
                pair = F.floor(F.col("stretch") / 2).alias("stretch")
                found = found.groupBy(pair, "key").agg(F.min_by("incoming", "stretch").alias("incoming"))
            again, others = sliced.where(stretch().isin(changed)), judged.where(~stretch().isin(changed))
        again = again.withColumn("stretch", stretch()).join(found, ["stretch", "key"])
        now = again.groupBy("stretch").applyInPandas(lambda part: judge(part.drop(columns="stretch")), result)
        judged = keep(now if others is None else others.unionByName(now))
        assumed, repeats = found, repeats + 1
