"""Undo the commits of one client and everything that was built on them.

A transaction is undone if its COMMIT came from the client, or if it read a key whose value an
undone transaction had written.  What that spreads to can be a chain through the whole log, so
transactions are followed in commit order, in slices judged at once.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.columns import endpoint as reply_endpoint
from txnflow.functions.slices import judge_in_slices
from txnflow.operators.validate import DEFAULT_SLICE_ROWS
from txnflow.plans.request_log import LogVerdicts, history_of, store_after
from txnflow.session import Materializer

ACCESS = "slice int, txn_id string, key string, commit_ms bigint, is_write boolean, undone boolean"


@dataclass
class Undo:
    transactions: DataFrame
    """txn_id and commit_ms of every undone transaction."""
    keys: DataFrame
    """key, amount, version, restored_amount, restored_version, undone_writes: one row per key
    whose last accepted writer is undone."""
    accounts: DataFrame
    """The account store with restored balances, in the columns of the store."""


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark the undone transactions of a slice.  What a key's last write was is one number: its
    commit time, doubled, and one more if its writer is undone."""
    rows = rows.sort_values(["commit_ms", "txn_id"], kind="stable")
    last: dict[str, int] = {}
    undone = []
    for _, own in itertools.groupby(rows.itertuples(index=False), key=lambda r: (r.commit_ms, r.txn_id)):
        own = list(own)
        met = [last.get(r.key, r.incoming) for r in own if r.is_read]
        mark = bool(own[0].undone) or any(w is not None and w == w and int(w) % 2 == 1 for w in met)
        undone += [mark] * len(own)
        last.update({r.key: 2 * int(r.commit_ms) + mark for r in own if r.is_write})
    return rows[["slice", "txn_id", "key", "commit_ms", "is_write"]].assign(undone=undone)


def undo_client_commits(lv: LogVerdicts, accounts: DataFrame, endpoint: str, slice_rows: int = DEFAULT_SLICE_ROWS) -> Undo:
    """Take back all accepted commits of the client at ``endpoint`` (``host:port``) in a judged log,
    with those that read what they wrote.

    Writing a key without having read it builds on nothing.  Each key goes back to its last
    accepted write that isn't undone, or else to its row in ``accounts``; a key that has neither
    leaves the store.
    """
    keep = Materializer(accounts.sparkSession, "undo")
    first = (F.col("type") == schemas.COMMIT) & (reply_endpoint() == endpoint)
    counting = lv.gathered.select("txn_id", F.col("commit_ms").alias("ts_ms"), F.col("commit_uid").alias("uid"))
    own = lv.assigned.where(first).join(counting, ["txn_id", "ts_ms", "uid"], "left_semi").select("txn_id", F.lit(True).alias("own")).distinct()
    rows = lv.validation.accesses.where("accepted").select("txn_id", "commit_ms", "key", "is_read", "is_write").join(own, "txn_id", "left")
    rows = keep(rows.select("txn_id", "commit_ms", "key", "is_read", "is_write", F.coalesce("own", F.lit(False)).alias("undone")))
    left = F.max(F.when(F.col("is_write"), 2 * F.col("commit_ms") + F.col("undone").cast("long")))
    marked, _ = judge_in_slices(rows, rows.count(), slice_rows, _follow, ACCESS, left, {}, keep)
    transactions = marked.where("undone").select("txn_id", "commit_ms").distinct()

    marks = transactions.select("txn_id", F.lit(True).alias("undone"))
    history = history_of(lv).join(marks, "txn_id", "left")
    write = F.struct("version", "amount")
    per_key = history.groupBy("key").agg(
        F.max(F.struct("version", "amount", "undone")).alias("last"),
        F.max(F.when(F.col("undone").isNull(), write)).alias("sound"),
        F.count("undone").alias("undone_writes"),
    ).where("last.undone")
    before = accounts.select("key", write.alias("seeded"))
    keys = keep(per_key.join(before, "key", "left").withColumn("back", F.coalesce("sound", "seeded")).select(
        "key", "last.amount", "last.version", F.col("back.amount").alias("restored_amount"), F.col("back.version").alias("restored_version"),
        "undone_writes", F.col("sound.version").alias("_last_write"),
    ))
    store = store_after(lv, accounts)
    kept = store.join(keys, "key", "left_anti")
    restored = keys.where("restored_version is not null").select(
        "key", F.col("restored_amount").alias("amount"), F.col("restored_version").alias("version"), F.col("_last_write").alias("last_write")
    )
    return Undo(transactions, keys.drop("_last_write"), kept.unionByName(restored))
