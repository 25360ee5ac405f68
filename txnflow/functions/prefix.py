"""Running aggregates along a key's history that stay parallel on hot keys.

A window partitioned by key puts all of a key's rows in one task.  When one key
holds a large share of the rows (a settlement account touched by every tenth
transfer, say) that task becomes the whole job.  ``running`` therefore splits keys
with more than ``hot_key_rows`` rows into chunks of about ``chunk_rows`` rows in time order,
computes the window inside each chunk, and adds the total of all earlier chunks,
taken from a per-chunk aggregate that has one row per chunk.  Both aggregates used
here (sum and max) combine across chunks exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.session import Materializer

DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 250_000
BROADCAST_LIMIT = 10_000
_STEPS = 1000


def hot_key_chunks(
    df: DataFrame, key: str, time_col: str, hot_key_rows: int, chunk_rows: int
) -> DataFrame | None:
    """Keys with more than ``hot_key_rows`` rows, with the times that cut them into chunks.

    The times are quantiles of the key's own rows, so chunks hold about ``chunk_rows`` rows
    (a thousandth of the key's rows at least) however unevenly those lie in time.  The
    result has at most ``rows / hot_key_rows`` rows and is checkpointed; its row count is
    checked before it is offered for broadcast.  None when no key is hot.
    """
    keep = Materializer(df.sparkSession, "hot-keys")
    hot = keep(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_key_rows))
    n_hot = hot.count()
    if n_hot == 0:
        return None
    small = n_hot <= BROADCAST_LIMIT
    hot = F.broadcast(hot) if small else hot
    steps = F.percentile_approx(time_col, [i / _STEPS for i in range(1, _STEPS)], 10 * _STEPS)
    cuts = df.join(hot, key).groupBy(key).agg(steps.alias("_at"), F.first("_n").alias("_n"))
    step = f"least({_STEPS - 1}, greatest(1, cast({_STEPS}L * {chunk_rows} / _n as int)))"
    cuts = cuts.select(key, F.expr(f"array_distinct(transform(sequence({step}, {_STEPS - 1}, {step}), i -> _at[i - 1]))").alias("_cuts"))
    cuts = keep(cuts)
    return F.broadcast(cuts) if small else cuts


def with_chunks(df: DataFrame, key: str, time_col: str, hot: DataFrame | None) -> DataFrame:
    """Add ``_chunk`` (0 on ordinary keys) and ``_hot`` columns."""
    if hot is None:
        return df.withColumn("_chunk", F.lit(0).cast("bigint")).withColumn("_hot", F.lit(False))
    before = F.size(F.filter("_cuts", lambda c: c < F.col(time_col)))
    return (
        df.join(hot, key, "left")
        .withColumn("_hot", F.col("_cuts").isNotNull())
        .withColumn("_chunk", F.when(F.col("_hot"), before).otherwise(0).cast("bigint"))
        .drop("_cuts")
    )


def running(
    df: DataFrame,
    key: str,
    order_by: list[str | Column],
    time_col: str,
    value: Column,
    out: str,
    how: str = "sum",
    include_current: bool = True,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``out``: the sum, maximum or minimum of ``value`` over the key's rows up to
    this one.

    Rows are ordered by ``order_by``, whose first element must be ``time_col``
    (chunks are cut on it).  ``include_current=False`` stops one row short.  For
    ``how="sum"`` an empty prefix gives 0; for ``max`` and ``min`` it gives null.
    """
    hot = hot_key_chunks(df, key, time_col, hot_key_rows, chunk_rows)
    return running_in_chunks(df, hot, [key], order_by, time_col, value, out, how, include_current)


def running_in_chunks(
    df: DataFrame,
    hot: DataFrame | None,
    keys: list[str],
    order_by: list[str | Column],
    time_col: str,
    value: Column,
    out: str,
    how: str = "sum",
    include_current: bool = True,
) -> DataFrame:
    """``running`` with chunks that ``hot_key_chunks`` found before, for repeated passes over the
    same keys.  The first of ``keys`` is the one that was cut; more of them divide its rows further.
    """
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    end = Window.currentRow if include_current else -1
    d = with_chunks(df, keys[0], time_col, hot).withColumn("_v", value)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_within", agg("_v").over(within))
    if hot is not None:
        per_chunk = (
            d.filter(F.col("_hot"))
            .groupBy(*keys, "_chunk")
            .agg(agg("_v").alias("_m"))
            .withColumn(
                "_carry",
                agg("_m").over(Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            )
            .drop("_m")
        )
        d = d.join(per_chunk, [*keys, "_chunk"], "left")
    else:
        d = d.withColumn("_carry", F.lit(None).cast(d.schema["_v"].dataType))
    if how == "sum":
        total = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    elif how == "max":
        total = F.greatest("_within", "_carry")
    else:
        total = F.least("_within", "_carry")
    return d.withColumn(out, total).drop("_v", "_within", "_carry", "_chunk", "_hot")


def latest_before(
    events: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    candidate: Column,
    out: str,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """As-of lookup: for every row, the greatest ``candidate`` among earlier rows.

    ``events`` is the union of query rows and candidate rows of each key; rows are
    ordered by ``time_col`` and then ``tie_col`` (so a query placed first at equal
    time sees only strictly earlier candidates).  ``candidate`` is a struct ordered
    so that its maximum is the row to return; it must be null on query rows.
    """
    return running(
        events,
        key,
        [time_col, tie_col],
        time_col,
        candidate,
        out,
        how="max",
        include_current=False,
        hot_key_rows=hot_key_rows,
        chunk_rows=chunk_rows,
    )
