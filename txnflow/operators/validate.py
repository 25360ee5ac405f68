"""Backward optimistic validation of committed transactions, judged in parallel.

The commit rule judges transactions one at a time in ``(commit_ms, txn_id)`` order.
Let ``L(k)`` be the commit time of the last *accepted* earlier transaction that
wrote key ``k``.  A transaction is accepted (200) when it read at least one key,
each read passes against ``L`` and each written key has ``L(k)`` undefined or below
its commit time; otherwise it is rejected (412) and changes nothing.

Rounds settle most transactions in parallel.  For every access, two running maxima
over the key's earlier writers bound ``L(k)``: from below by writers known to be
accepted, from above by all that may still be.  Where both bounds give the same
answer the access is judged, and so is a transaction once one access surely fails or
all surely pass.  Settled transactions leave the working set: rejected ones move
nothing, and accepted ones live on as the lower bound of the rows behind them.

A chain of transactions that each depend on the one before settles one link a round.
As soon as a round settles less than half of what was open, the rest is therefore judged
in slices of commit time, all at once, as ``txnflow.functions.slices`` describes.

Each round is two exchanges: one by key and one by transaction.  Keys that carry more
than ``hot_key_rows`` accesses are split into chunks of about ``chunk_rows`` rows, and
the maxima of earlier chunks are carried in from a small aggregate.  Every round is
checkpointed to cut lineage, and only counts reach the driver, observed on its own job.

Read checks come in two forms:

``read_time``
    each read carries the time it was made; it passes when ``L(k)`` is undefined
    or ``L(k) < read_ms`` (nothing accepted was written since it was read).
``version``
    each read carries the version it saw; it passes when ``L(k)`` is undefined or
    equals that version exactly.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.prefix import hot_key_chunks, running_in_chunks, with_chunks
from txnflow.functions.slices import judge_in_slices
from txnflow.session import Materializer, ensure_checkpoint_dir

READ_TIME = "read_time"
VERSION = "version"

DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 250_000
DEFAULT_SLICE_ROWS = 20_000


@dataclass
class Validation:
    verdicts: DataFrame
    """txn_id, commit_ms, status, reason: one row per input transaction."""
    accesses: DataFrame
    """txn_id, commit_ms, key, is_read, is_write, read_at, read_at_max, last_write,
    read_bad, write_bad, accepted: one row per key of each judged transaction, with
    ``last_write`` the L(k) the transaction met at its turn."""
    rounds: int


def key_entries(reads: str = "reads", writes: str = "writes", at: str = "at") -> Column:
    """Reduce a transaction's read and write lists to one entry per distinct key.

    ``reads`` is an array of structs with ``key`` and ``at`` (read time or version);
    ``writes`` an array of structs with ``key``.  Working inside the arrays keeps
    this reduction shuffle-free: a transaction is one row.
    """
    r = F.coalesce(F.col(reads), F.array())
    w = F.coalesce(F.col(writes), F.array())
    keys = F.array_distinct(F.concat(F.transform(r, lambda e: e["key"]), F.transform(w, lambda e: e["key"])))

    def entry(k: Column) -> Column:
        mine = F.filter(r, lambda e: e["key"] == k)
        ats = F.transform(mine, lambda e: e[at])
        return F.struct(
            k.alias("key"),
            (F.size(mine) > 0).alias("is_read"),
            F.exists(w, lambda e: e["key"] == k).alias("is_write"),
            F.array_min(ats).alias("read_at"),
            F.array_max(ats).alias("read_at_max"),
        )

    return F.transform(keys, entry)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_bad(mode: str) -> Column:
    L, lo, hi = F.col("last_write"), F.col("read_at"), F.col("read_at_max")
    failing = L >= lo if mode == READ_TIME else (lo != L) | (hi != L)
    return F.col("is_read") & L.isNotNull() & failing


def _certain(mode: str) -> tuple[Column, Column]:
    """Whether an access surely fails, and surely passes, when all that is known of
    ``L(k)`` is ``low <= L(k) <= high``; a null ``low`` leaves ``L(k)`` possibly undefined,
    a null ``high`` makes it so."""
    low, high, lo, hi = F.col("low"), F.col("high"), F.col("read_at"), F.col("read_at_max")
    if mode == READ_TIME:
        read_fails, read_passes = low >= lo, high < lo
    else:
        read_fails = low.isNotNull() & ((lo != hi) | (lo < low) | (lo > high))
        read_passes = (low == high) & (lo == high) & (hi == high)
    never = high.isNull()
    fails = (F.col("is_read") & read_fails) | (F.col("is_write") & (low >= F.col("commit_ms")))
    passes = (~F.col("is_read") | never | read_passes) & (~F.col("is_write") | never | (high < F.col("commit_ms")))
    return F.coalesce(fails, F.lit(False)), F.coalesce(passes, F.lit(False))


def _round(state: DataFrame, mode: str, has_hot: bool) -> DataFrame:
    """Judge what can be judged: ``verdict`` is null while it depends on open transactions."""
    sure = F.max(F.when(F.col("is_write") & F.col("done"), F.col("commit_ms")))
    maybe = F.max(F.when(F.col("is_write"), F.col("commit_ms")))
    earlier = Window.partitionBy("key", "chunk").orderBy("commit_ms", "txn_id").rowsBetween(Window.unboundedPreceding, -1)
    s = state.withColumn("_sure", sure.over(earlier)).withColumn("_maybe", maybe.over(earlier))
    bounds = ["_sure"], ["_maybe"]
    if has_hot:
        before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        chunks = state.filter("is_hot").groupBy("key", "chunk").agg(sure.alias("_s"), maybe.alias("_m"))
        chunks = chunks.select("key", "chunk", F.max("_s").over(before).alias("_sure_before"), F.max("_m").over(before).alias("_maybe_before"))
        s = s.join(chunks, ["key", "chunk"], "left")
        bounds = ["_sure", "_sure_before"], ["_maybe", "_maybe_before"]
    s = s.withColumn("high", F.greatest("low", *bounds[1], F.lit(None).cast("bigint")))
    s = s.withColumn("low", F.greatest("low", *bounds[0], F.lit(None).cast("bigint")))
    fails, passes = _certain(mode)
    of_txn = Window.partitionBy("txn_id")
    s = s.withColumn("_fails", F.max(fails).over(of_txn)).withColumn("_passes", F.min(passes).over(of_txn))
    verdict = F.when(F.col("done"), F.lit(True)).when(F.col("_fails"), F.lit(False)).when(F.col("_passes"), F.lit(True))
    return s.withColumn("verdict", verdict).select(*STATE_COLUMNS, "verdict")


STATE_COLUMNS = ["txn_id", "commit_ms", "key", "chunk", "is_hot", "is_read", "is_write", "read_at", "read_at_max", "low", "done"]


def _judge_in_order(mode: str):
    """Judge one slice of commit time, transaction by transaction."""

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["commit_ms", "txn_id"], kind="stable")
        last: dict[str, int] = {}
        verdicts = []
        for _, own in itertools.groupby(rows.itertuples(index=False), key=lambda r: r.txn_id):
            own = list(own)
            ok = own[0].done or all(_passes(r, last.get(r.key), mode) for r in own)
            verdicts += [ok] * len(own)
            if ok:
                last.update({r.key: r.commit_ms for r in own if r.is_write})
        return rows[["slice", "txn_id", "key", "commit_ms", "is_write", "done"]].assign(verdict=verdicts)

    return judge


def _passes(row, last: int | None, mode: str) -> bool:
    known = [int(x) for x in (row.low, row.incoming, last) if x is not None and x == x]
    if not known:
        return True
    latest = max(known)
    if row.is_write and latest >= row.commit_ms:
        return False
    if not row.is_read:
        return True
    return latest < row.read_at if mode == READ_TIME else row.read_at == latest == row.read_at_max


def _judge_slices(state: DataFrame, rows: int, mode: str, slice_rows: int, keep: Materializer) -> tuple[DataFrame, int]:
    """Judge the rest in slices.  Returns the new verdicts and how often slices were repeated."""
    kind = state.schema["txn_id"].dataType.simpleString()
    result = f"slice int, txn_id {kind}, key string, commit_ms bigint, is_write boolean, done boolean, verdict boolean"
    left = F.max(F.when(F.col("is_write") & F.col("verdict"), F.col("commit_ms")))
    state = state.drop("chunk", "is_hot")
    judged, repeats = judge_in_slices(state, rows, slice_rows, _judge_in_order(mode), result, left, {"verdict": F.col("done")}, keep)
    return judged.where("not done").select("txn_id", "verdict"), repeats


def _decide(accesses: DataFrame, mode: str, has_hot: bool, slice_rows: int, keep: Materializer) -> tuple[DataFrame, int]:
    """``txn_id`` and ``accepted`` of every judged transaction, and the number of rounds."""
    state = accesses.withColumn("low", F.col("initial_write")).withColumn("done", F.lit(False)).select(*STATE_COLUMNS)
    decided, rounds, had = [], 0, None
    while True:
        seen = Observation(f"round-{rounds}")
        judged = _round(state, mode, has_hot).observe(
            seen,
            F.count_if(F.col("verdict").isNull()).alias("open"),
            F.count_if(F.col("verdict") | F.col("verdict").isNull()).alias("live"),
            F.count(F.lit(1)).alias("rows"),
        )
        judged = keep(judged)
        rounds += 1
        counts = seen.get
        decided.append(judged.filter("not done and verdict is not null").select("txn_id", "verdict"))
        # rejected rows move nothing any more; accepted ones count once more, then live on in ``low``
        state = judged.filter("not done and coalesce(verdict, true)").withColumn("done", F.col("verdict").isNotNull()).drop("verdict")
        if not counts["rows"] or not counts["open"]:
            break
        if had is not None and 2 * counts["open"] > had:
            rest, repeats = _judge_slices(state, counts["live"], mode, slice_rows, keep)
            decided.append(rest)
            rounds += repeats
            break
        had = counts["open"]
    return _union(decided).groupBy("txn_id").agg(F.first("verdict").alias("accepted")), rounds


def validate(
    transactions: DataFrame,
    mode: str = READ_TIME,
    initial_last_write: DataFrame | None = None,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> Validation:
    """Judge transactions by the commit rule.

    ``transactions`` has one row per transaction: ``txn_id``, ``commit_ms``,
    ``reads`` (array of struct ``key``, ``at``), ``writes`` (array of struct with
    ``key``) and optionally ``forced_reason`` (a non-null reason rejects the
    transaction without judging it; it then moves nothing).  ``initial_last_write``
    (``key``, ``last_write``) seeds ``L`` from an earlier log; by default ``L``
    starts undefined everywhere.
    """
    spark = transactions.sparkSession
    ensure_checkpoint_dir(spark)
    keep = Materializer(spark, "validate")
    if "forced_reason" not in transactions.columns:
        transactions = transactions.withColumn("forced_reason", F.lit(None).cast("string"))
    txns = transactions.select(
        "txn_id",
        "commit_ms",
        (F.size(F.coalesce(F.col("reads"), F.array())) > 0).alias("has_read"),
        "forced_reason",
        key_entries().alias("entries"),
    )
    judged = txns.filter(F.col("has_read") & F.col("forced_reason").isNull())
    acc = judged.select("txn_id", "commit_ms", F.inline("entries"))
    if initial_last_write is not None:
        seed = initial_last_write.groupBy("key").agg(F.max("last_write").alias("initial_write"))
        acc = acc.join(seed, "key", "left")
    else:
        acc = acc.withColumn("initial_write", F.lit(None).cast("bigint"))
    acc = keep(acc)
    hot = hot_key_chunks(acc, "key", "commit_ms", hot_key_rows, chunk_rows)
    chunked = with_chunks(acc, "key", "commit_ms", hot).withColumnRenamed("_chunk", "chunk").withColumnRenamed("_hot", "is_hot")
    decided, rounds = _decide(chunked, mode, hot is not None, slice_rows, keep)

    # with all verdicts known, one more pass gives what each transaction met at its turn
    state = running_in_chunks(
        acc.join(decided, "txn_id"), hot, ["key"], ["commit_ms", "txn_id"], "commit_ms",
        F.when(F.col("is_write") & F.col("accepted"), F.col("commit_ms")), "_written", how="max", include_current=False,
    )
    state = state.withColumn("last_write", F.greatest("_written", "initial_write"))
    state = keep(
        state.withColumn("read_bad", F.coalesce(_read_bad(mode), F.lit(False))).withColumn(
            "write_bad", F.coalesce(F.col("is_write") & (F.col("last_write") >= F.col("commit_ms")), F.lit(False))
        )
    )

    per_txn = state.groupBy("txn_id").agg(
        F.max("read_bad").alias("any_read_bad"),
        F.max("write_bad").alias("any_write_bad"),
    )
    verdicts = (
        txns.select("txn_id", "commit_ms", "has_read", "forced_reason")
        .join(per_txn, "txn_id", "left")
        .select(
            "txn_id",
            "commit_ms",
            F.when(
                F.col("forced_reason").isNull()
                & F.col("has_read")
                & ~F.coalesce(F.col("any_read_bad"), F.lit(False))
                & ~F.coalesce(F.col("any_write_bad"), F.lit(False)),
                F.lit(schemas.STATUS_OK),
            )
            .otherwise(F.lit(schemas.STATUS_REJECTED))
            .alias("status"),
            F.when(F.col("forced_reason").isNotNull(), F.col("forced_reason"))
            .when(~F.col("has_read"), F.lit(schemas.NO_READ))
            .when(F.col("any_read_bad"), F.lit(schemas.STALE_READ))
            .when(F.col("any_write_bad"), F.lit(schemas.WRITE_CONFLICT))
            .alias("reason"),
        )
    )
    accesses = state.select(
        "txn_id",
        "commit_ms",
        "key",
        "is_read",
        "is_write",
        "read_at",
        "read_at_max",
        "last_write",
        "read_bad",
        "write_bad",
        "accepted",
    )
    return Validation(verdicts=verdicts, accesses=accesses, rounds=rounds)


def validate_alone(
    transactions: DataFrame, last_write: DataFrame, mode: str = VERSION
) -> DataFrame:
    """Judge each transaction as if it were the next one after a fixed last-write
    index: members of the batch never affect each other, so one pass suffices.

    Returns txn_id, commit_ms, status, reason.
    """
    txns = transactions.select(
        "txn_id",
        "commit_ms",
        (F.size(F.coalesce(F.col("reads"), F.array())) > 0).alias("has_read"),
        key_entries().alias("entries"),
    )
    acc = txns.select("txn_id", F.col("commit_ms"), F.inline("entries"))
    lw = last_write.groupBy("key").agg(F.max("last_write").alias("last_write"))
    acc = acc.join(lw, "key", "left")
    acc = acc.withColumn("read_bad", _read_bad(mode)).withColumn(
        "write_bad",
        F.col("is_write") & F.col("last_write").isNotNull() & (F.col("last_write") >= F.col("commit_ms")),
    )
    per_txn = acc.groupBy("txn_id").agg(
        F.max("read_bad").alias("any_read_bad"), F.max("write_bad").alias("any_write_bad")
    )
    return (
        txns.select("txn_id", "commit_ms", "has_read")
        .join(per_txn, "txn_id", "left")
        .select(
            "txn_id",
            "commit_ms",
            F.when(
                F.col("has_read")
                & ~F.coalesce(F.col("any_read_bad"), F.lit(False))
                & ~F.coalesce(F.col("any_write_bad"), F.lit(False)),
                F.lit(schemas.STATUS_OK),
            )
            .otherwise(F.lit(schemas.STATUS_REJECTED))
            .alias("status"),
            F.when(~F.col("has_read"), F.lit(schemas.NO_READ))
            .when(F.col("any_read_bad"), F.lit(schemas.STALE_READ))
            .when(F.col("any_write_bad"), F.lit(schemas.WRITE_CONFLICT))
            .alias("reason"),
        )
    )
