"""Request-level operators: transaction ids, accesses, routing and gathering.

A transaction is every request sharing a ``txn_id``; it is closed by its first
COMMIT (by ``ts_ms``, then ``uid``).  There is no BEGIN or ABORT, so READs that
never see a COMMIT are abandoned, and COMMITs after the first are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.columns import last_position_values, non_empty

MINT_PREFIX = "minted-"


def minted_id() -> Column:
    """A stable id for a request that came without one: the hash of the whole row.

    Distinct rows of a clean log hash to distinct ids, the same rows hash to the
    same ids on every rerun, and the prefix keeps them apart from client ids.
    """
    return F.concat(
        F.lit(MINT_PREFIX),
        F.sha2(F.to_json(F.struct(*[F.col(c) for c in schemas.REQUEST_COLUMNS])), 256),
    )


def assign_txn_ids(requests: DataFrame) -> DataFrame:
    """Keep a client's non-empty ``txn_id``; mint one for null or empty ids."""
    given = non_empty("txn_id")
    return requests.select(
        *[c for c in schemas.REQUEST_COLUMNS if c != "txn_id"],
        F.when(given, F.col("txn_id")).otherwise(minted_id()).alias("txn_id"),
        (~given).alias("minted"),
    ).select(*schemas.REQUEST_COLUMNS, "minted")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One access per key read or written, in request order (``pos`` from 0).

    A READ gives its ``read_keys`` (``is_write`` false, null value); a COMMIT its
    ``writes``; UNKNOWN rows and empty lists give nothing.
    """
    entries = F.when(
        F.col("type") == schemas.READ,
        F.transform(
            "read_keys",
            lambda k: F.struct(k.alias("key"), F.lit(False).alias("is_write"), F.lit(None).cast("double").alias("value")),
        ),
    ).when(
        F.col("type") == schemas.COMMIT,
        F.transform(
            "writes",
            lambda w: F.struct(w["key"].alias("key"), F.lit(True).alias("is_write"), w["value"].alias("value")),
        ),
    )
    return (
        requests.select("txn_id", "request_uid", "uid", "ts_ms", F.posexplode(entries).alias("pos", "e"))
        .select("txn_id", "request_uid", "uid", "ts_ms", F.col("pos").cast("int").alias("pos"), "e.*")
    )


def route_requests(requests: DataFrame) -> DataFrame:
    """Tag each request ``read`` when it carries a read payload (even an empty one),
    ``other`` otherwise; the two routes partition the log."""
    return requests.select(
        "uid",
        "request_uid",
        "txn_id",
        "type",
        "ts_ms",
        F.when(F.col("read_keys").isNotNull(), F.lit("read")).otherwise(F.lit("other")).alias("route"),
    )


def counting_commit(commits: str) -> Column:
    """The COMMIT that counts, of a sorted array of structs ``ts_ms``, ``uid``, ``request_uid``
    and ``writes``: the earliest by (ts_ms, uid).  Rows tied for it count as one COMMIT, which
    writes what all of them write."""
    first = F.get(commits, F.lit(0))
    tied = F.filter(commits, lambda c: (c["ts_ms"] == first["ts_ms"]) & c["uid"].eqNullSafe(first["uid"]))
    writes = F.flatten(F.transform(tied, lambda c: F.coalesce(c["writes"], F.array())))
    return F.struct(*[first[f].alias(f) for f in ("ts_ms", "uid", "request_uid")], writes.alias("writes"))


def gather_transactions(requests: DataFrame, with_first_read: bool = False) -> DataFrame:
    """One row per transaction that has a COMMIT: its counting COMMIT, the keys it read
    up to that COMMIT (earliest read time each, sorted), its writes (last position per
    key, sorted) and the number of READs that came after the COMMIT.

    A single exchange on ``txn_id``: the READ rows of a transaction are gathered with
    its COMMITs and reduced inside the arrays.
    """
    grouped = requests.groupBy("txn_id").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("type") == schemas.COMMIT, F.struct("ts_ms", "uid", "request_uid", "writes")))
        ).alias("commits"),
        F.collect_list(
            F.when(
                F.col("type") == schemas.READ,
                F.struct(F.col("ts_ms").alias("ts_ms"), F.col("read_keys").alias("keys")),
            )
        ).alias("read_rows"),
    )
    committed = grouped.filter(F.size("commits") > 0).withColumn("c", counting_commit("commits"))
    return reduce_gathered(committed, with_first_read)


def reduce_gathered(grouped: DataFrame, with_first_read: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn (txn_id, c = counting COMMIT struct, read_rows) into a gathered transaction, with the
    columns of ``grouped`` that ``keep`` names."""
    c = F.col("c.ts_ms")
    in_time = F.filter("read_rows", lambda r: r["ts_ms"] <= c)
    pairs = F.flatten(
        F.transform(
            in_time,
            lambda r: F.transform(
                F.coalesce(r["keys"], F.array().cast("array<string>")),
                lambda k: F.struct(k.alias("key"), r["ts_ms"].alias("read_ms")),
            ),
        )
    )
    # a column of its own, or else it is put together again for every key
    grouped, pairs = grouped.withColumn("_pairs", pairs), F.col("_pairs")
    keys = F.array_sort(F.array_distinct(F.transform(pairs, lambda p: p["key"])))
    reads = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.array_min(F.transform(F.filter(pairs, lambda p: p["key"] == k), lambda p: p["read_ms"])).alias(
                "read_ms"
            ),
        ),
    )
    return grouped.select(
        "txn_id",
        c.alias("commit_ms"),
        F.col("c.uid").alias("commit_uid"),
        F.col("c.request_uid").alias("request_uid"),
        reads.alias("reads"),
        last_position_values(F.coalesce(F.col("c.writes"), F.array().cast("array<struct<key:string,value:double>>"))).alias(
            "writes"
        ),
        F.size(F.filter("read_rows", lambda r: r["ts_ms"] > c)).cast("bigint").alias("late_reads"),
        *(
            [F.array_min(F.transform("read_rows", lambda r: r["ts_ms"])).alias("first_read_ms")]
            if with_first_read
            else []
        ),
        *keep,
    )


def require_reads(gathered: DataFrame) -> DataFrame:
    """Whether each gathered transaction read anything before committing."""
    return gathered.select("txn_id", (F.size("reads") > 0).alias("has_read"))


def late_reads(requests: DataFrame) -> DataFrame:
    """READ rows of a client-named transaction arriving after its counting COMMIT."""
    named = requests.filter(non_empty("txn_id"))
    first = (
        named.filter(F.col("type") == schemas.COMMIT)
        .groupBy("txn_id")
        .agg(F.min(F.struct("ts_ms", "uid")).alias("c"))
        .select("txn_id", F.col("c.ts_ms").alias("commit_ms"))
    )
    return (
        named.filter(F.col("type") == schemas.READ)
        .join(first, "txn_id")
        .filter(F.col("ts_ms") > F.col("commit_ms"))
        .select("txn_id", "uid", "request_uid", "read_keys", F.col("ts_ms").alias("read_ms"), "commit_ms")
    )


def abandoned_transactions(requests: DataFrame) -> DataFrame:
    """Client-named transactions that read but never committed."""
    named = requests.filter(non_empty("txn_id"))
    return (
        named.groupBy("txn_id")
        .agg(
            F.count_if(F.col("type") == schemas.READ).alias("reads"),
            F.count_if(F.col("type") == schemas.COMMIT).alias("_commits"),
            F.min(F.when(F.col("type") == schemas.READ, F.col("ts_ms"))).alias("first_read_ms"),
            F.max(F.when(F.col("type") == schemas.READ, F.col("ts_ms"))).alias("last_read_ms"),
            F.array_sort(
                F.array_distinct(F.flatten(F.collect_list(F.when(F.col("type") == schemas.READ, F.col("read_keys")))))
            ).alias("keys"),
        )
        .filter((F.col("reads") > 0) & (F.col("_commits") == 0))
        .drop("_commits")
    )


def duplicate_commits(requests: DataFrame) -> DataFrame:
    """COMMITs of a client-named transaction after its first one, with their rank."""
    named = requests.filter(non_empty("txn_id") & (F.col("type") == schemas.COMMIT))
    w = Window.partitionBy("txn_id").orderBy("ts_ms", "uid")
    return (
        named.select(
            "txn_id",
            "uid",
            "request_uid",
            F.col("ts_ms").alias("commit_ms"),
            F.row_number().over(w).alias("position"),
            F.first("ts_ms").over(w).alias("first_commit_ms"),
        )
        .filter(F.col("position") >= 2)
        .select("txn_id", "uid", "request_uid", "commit_ms", "first_commit_ms", F.col("position").cast("int"))
    )
