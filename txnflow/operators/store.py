"""The account store: lookups, the last-write index, upserts and audits.

The store maps ``key -> (amount, version)``; a version is the commit time of the
write that produced the value.  The last-write index ``key -> last_write`` holds
the commit time of the last accepted write and is separate from the store:
seeded rows are not in it, so ``last_write`` is null on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.prefix import latest_before, running

# Candidate priority on equal versions: a logged write beats the snapshot row.
SNAPSHOT = 0
LOGGED = 1
DEFAULT_KEEP_MS = 3_600_000


def last_writes(applied: DataFrame) -> DataFrame:
    """Latest commit time per key of a write log, whatever the order or repetition."""
    return applied.groupBy("key").agg(F.max("version").alias("last_write"))


def audit_versions(applied: DataFrame) -> DataFrame:
    """Writes in log order (``seq``) whose version is not positive, or not above the
    greatest version of the key's earlier writes."""
    d = running(
        applied.distinct(), "key", ["seq"], "seq", F.col("version"), "previous_max", how="max", include_current=False
    )
    kind = F.when(F.col("version") <= 0, F.lit("non_positive")).when(
        F.col("previous_max").isNotNull() & (F.col("version") <= F.col("previous_max")), F.lit("not_increasing")
    )
    return (
        d.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("seq", "key", "version", "previous_max", "kind")
    )


def compact_write_log(applied: DataFrame, keep_ms: int = DEFAULT_KEEP_MS) -> DataFrame:
    """Drop writes that nobody can see who reads at ``keep_ms`` before the last version or later.

    Kept are all writes after that horizon and, of each key, the one it holds at the horizon:
    the greatest version, and of equal ones the greatest ``seq``.  Exact repeats count once.
    Balances from the horizon on, and the last-write index, are those of the full log.
    """
    newest = applied.agg(F.max("version")).first()[0]
    if newest is None:
        return applied
    horizon = newest - keep_ms
    names = applied.columns
    seen = F.max(F.struct("version", "seq", *[c for c in names if c not in ("version", "seq", "key")])).alias("w")
    held = applied.filter(F.col("version") <= horizon).groupBy("key").agg(seen).select("key", "w.*").select(*names)
    return applied.filter(F.col("version") > horizon).distinct().unionByName(held)


def trace_total_drift(accounts: DataFrame, applied: DataFrame, tolerance: float = 1e-4, **options) -> DataFrame:
    """Transactions of the write log that changed the total of all balances.

    Writes reach the store in order of ``seq``, and take effect unless the store holds a later
    version of the key.  ``total_after`` is the total of all balances right after a transaction's
    last write.  ``options`` are those of ``running``, which cuts the log into chunks for the total.
    """
    writes = applied.distinct()
    held = F.struct("version", "seq", "amount")
    # a seeded row is as good as a write before all others
    first = accounts.select(F.lit(schemas.ABSENT).alias("seq"), "key", "amount", "version", F.lit(None).cast("string").alias("txn_id"))
    log = running(writes.unionByName(first), "key", ["seq"], "seq", held, "before", how="max", include_current=False, **options)
    effect = F.col("before").isNull() | (F.col("version") >= F.col("before.version"))
    change = F.when(effect, F.col("amount") - F.coalesce("before.amount", F.lit(0.0))).otherwise(0.0)
    log = log.select("seq", "txn_id", change.alias("change"), F.lit("all").alias("log"))
    total = running(log, "log", ["seq"], "seq", F.col("change"), "total", **options)
    per_txn = total.filter(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum("change").alias("net_change"), F.max_by("total", "seq").alias("total_after")
    )
    return per_txn.filter(F.abs("net_change") > tolerance)


def _candidates(accounts: DataFrame, applied: DataFrame) -> DataFrame:
    snap = accounts.select(
        "key",
        "version",
        F.lit(SNAPSHOT).alias("prio"),
        F.lit(None).cast("bigint").alias("seq"),
        "amount",
    )
    logged = applied.distinct().select("key", "version", F.lit(LOGGED).alias("prio"), "seq", "amount")
    return snap.unionByName(logged)


def apply_write_log(accounts: DataFrame, applied: DataFrame) -> DataFrame:
    """Upsert a write log into the snapshot: per key the greatest version wins; on equal
    versions a logged write beats the snapshot and the later ``seq`` wins.  The
    result ignores file order, and applying the same log again changes nothing.

    ``last_write`` is the greatest logged version of the key (null if none); a
    ``last_write`` already on ``accounts`` is kept when greater.
    """
    acc = accounts if "last_write" in accounts.columns else accounts.withColumn(
        "last_write", F.lit(None).cast("bigint")
    )
    cand = _candidates(acc, applied).withColumn(
        "lw", F.when(F.col("prio") == LOGGED, F.col("version"))
    )
    prior = acc.select("key", F.col("last_write").alias("lw"))
    per_key = cand.groupBy("key").agg(
        F.max(F.struct("version", "prio", "seq", "amount")).alias("w"),
        F.max("lw").alias("lw"),
    )
    return (
        per_key.join(prior.withColumnRenamed("lw", "prior_lw"), "key", "left")
        .select(
            "key",
            F.col("w.amount").alias("amount"),
            F.col("w.version").alias("version"),
            F.greatest("lw", "prior_lw").alias("last_write"),
        )
    )


def account_balances_asof(accounts: DataFrame, applied: DataFrame, as_of_ms: int) -> DataFrame:
    """Every key's amount and version as of ``as_of_ms``: the candidate with the greatest
    version at or before it (a logged write beating the snapshot on ties)."""
    return (
        _candidates(accounts, applied)
        .filter(F.col("version") <= F.lit(as_of_ms))
        .groupBy("key")
        .agg(F.max(F.struct("version", "prio", "seq", "amount")).alias("w"))
        .select("key", F.col("w.amount").alias("amount"), F.col("w.version").alias("version"))
    )


def apply_history(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """The store after a batch of accepted writes: each written key takes its latest
    accepted value, with ``version`` and ``last_write`` its commit time; keys never
    written keep their row.  ``history`` is (key, amount, version)."""
    acc = accounts if "last_write" in accounts.columns else accounts.withColumn(
        "last_write", F.lit(None).cast("bigint")
    )
    written = history.groupBy("key").agg(F.max(F.struct("version", "amount")).alias("h"))
    return acc.join(written, "key", "full_outer").select(
        "key",
        F.when(F.col("h").isNotNull(), F.col("h.amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(F.col("h").isNotNull(), F.col("h.version")).otherwise(F.col("version")).alias("version"),
        F.when(F.col("h").isNotNull(), F.greatest(F.col("h.version"), F.col("last_write")))
        .otherwise(F.col("last_write"))
        .alias("last_write"),
    )


def save_by_key(accounts: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Save the store as a new table whose files are dealt out by key, and return that table.

    Lookups by key then bring their own rows to the store, which is read in place: where a job
    looks up many batches, the store is shuffled once, here, and not for each of them.  The
    data lie in ``path``; ``buckets`` is the number of shuffle partitions unless given, and
    should keep a bucket small enough for one task.  An existing table is never replaced.
    """
    spark = accounts.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = accounts.repartition(n, "key").write.bucketBy(n, "key").sortBy("key")
    dealt.option("path", path).saveAsTable(table)
    return spark.table(table)


def touched_keys(requests: DataFrame) -> DataFrame:
    """Distinct keys that a batch of requests reads or writes."""
    keys = F.when(F.col("type") == schemas.READ, F.col("read_keys")).when(
        F.col("type") == schemas.COMMIT, F.transform("writes", lambda w: w["key"])
    )
    return requests.select(F.explode(keys).alias("key")).distinct()


def distinct_keys(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts rows whose key a batch touches, so later lookups read only those."""
    return accounts.join(touched_keys(requests), "key", "left_semi")


def resolve_reads(read_accesses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Amount and version of each read access from the snapshot; an absent key reads as
    0.0 with version ABSENT.  Each READ gets only its own keys."""
    acc = accounts.select("key", F.col("amount").alias("_amount"), F.col("version").alias("_version"))
    return read_accesses.join(acc, "key", "left").select(
        "txn_id",
        "request_uid",
        "uid",
        "ts_ms",
        "pos",
        "key",
        F.coalesce("_amount", F.lit(0.0)).alias("amount"),
        F.coalesce("_version", F.lit(schemas.ABSENT).cast("bigint")).alias("version"),
    )


def resolve_reads_asof(
    read_accesses: DataFrame, accounts: DataFrame, applied: DataFrame, lag_ms: int = 0
) -> DataFrame:
    """What each read would have returned at its time: the candidate (snapshot row or
    logged write) with the greatest version below ``ts_ms - lag_ms``.

    An as-of join done as one ordered pass per key: reads and candidates are united,
    reads sort before candidates of the same time, and each read takes the maximum
    candidate seen so far.  Hot keys are split in time chunks (see ``running``).
    """
    q = read_accesses.select(
        "txn_id",
        "request_uid",
        "uid",
        "ts_ms",
        "pos",
        "key",
        (F.col("ts_ms") - F.lit(lag_ms)).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("struct<version:bigint,prio:int,seq:bigint,amount:double>").alias("_cand"),
    )
    c = _candidates(accounts, applied).select(
        F.lit(None).cast("string").alias("txn_id"),
        F.lit(None).cast("string").alias("request_uid"),
        F.lit(None).cast("bigint").alias("uid"),
        F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("int").alias("pos"),
        "key",
        F.col("version").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(F.col("version"), F.col("prio").cast("int").alias("prio"), "seq", "amount").alias("_cand"),
    )
    seen = latest_before(q.unionByName(c), "key", "_t", "_kind", F.col("_cand"), "_best")
    return seen.filter(F.col("_kind") == 0).select(
        "txn_id",
        "request_uid",
        "uid",
        "ts_ms",
        "pos",
        "key",
        F.coalesce(F.col("_best.amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("_best.version"), F.lit(schemas.ABSENT).cast("bigint")).alias("version"),
    )
