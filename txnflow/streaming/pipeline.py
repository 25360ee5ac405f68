"""The transaction dataflow over the request stream, carrying the store forward.

Each micro-batch releases the transactions whose COMMIT the watermark has passed (a
contiguous slice of commit time), the READs the watermark has passed, and COMMITs that
arrived after their transaction (see ``txnflow.streaming.transactions``).  The batch then,
in this order:

1. judges its transactions with the last-write index carried over from the
   accepted writes of all earlier batches, and writes ``verdicts``;
2. writes its accepted writes to ``history``, and the last one of each key to ``carried``;
3. answers its READs from the snapshot, what was carried and its own writes, and its
   COMMITs with their verdicts, and writes ``responses``.

Every output goes to ``<table>/batch_id=<n>`` with mode ``overwrite`` and a batch
only reads what earlier batch ids wrote, so a replayed batch recomputes and
replaces exactly what it wrote: nothing is lost or delivered twice.  The account
store is the snapshot with ``history`` applied.

Every ``COMPACT_EVERY`` batches, ``carried`` gets the last write of all keys anew, so a
batch reads one such copy and a bounded number of small ones, however long the stream
has run.  Only the ids in ``verdicts`` are looked through whole, for second COMMITs, and
those in ``expired``, for COMMITs of transactions that were given up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.functions.columns import non_empty
from txnflow.operators.requests import reduce_gathered
from txnflow.operators.store import apply_history
from txnflow.operators.validate import READ_TIME, validate
from txnflow.plans.request_log import answer_reads
from txnflow.streaming.runner import DEFAULT_INTAKE_BYTES, StreamRun, no_rows, read_output, run, write_batch
from txnflow.streaming.transactions import (
    DEFAULT_DELAY_MS,
    _heartbeat,
    _source,
    identified_stream,
    release,
)

COMPACT_EVERY = 32
WRITES_TYPE = "array<struct<key:string,value:double>>"

HISTORY = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("version", T.LongType()),
        T.StructField("txn_id", T.StringType()),
    ]
)
VERDICTS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("request_uid", T.StringType()),
        T.StructField("commit_ms", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
RESPONSES = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_uid", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("key_values", T.ArrayType(schemas.WRITE_ENTRY)),
    ]
)


def _latest(history: DataFrame) -> DataFrame:
    """The last accepted write of each key, in the columns of ``history``."""
    last = F.max(F.struct("version", "amount", "txn_id")).alias("w")
    return history.groupBy("key").agg(last).select("key", "w.amount", "w.version", "w.txn_id")


def _carried_into(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """The last accepted write of each key before a batch: what the last compaction and the
    batches since then stored."""
    if batch_id == 0:
        return no_rows(spark, HISTORY)
    since = (batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY
    stored = [f"{base}/carried/batch_id={i}" for i in range(since, batch_id)]
    return _latest(spark.read.schema(HISTORY).parquet(*stored))


def _judged_before(spark: SparkSession, base: str, txns: DataFrame, batch_id: int) -> DataFrame:
    """Ids of transactions that an earlier batch judged.  The gathering state forgets them
    after a while, the stored verdicts don't."""
    if batch_id == 0:
        return txns.select("txn_id").limit(0)
    verdicts = spark.read.parquet(f"{base}/verdicts").filter(F.col("batch_id") < batch_id)
    return verdicts.select("txn_id").join(txns.select("txn_id"), "txn_id").distinct()


def _with_expiry(spark: SparkSession, base: str, txns: DataFrame, ttl_ms: int, batch_id: int) -> DataFrame:
    """Set ``forced_reason`` on transactions whose COMMIT came more than ``ttl_ms`` after their
    first READ.  Of those that an earlier batch gave up, only the id is left."""
    late = F.col("commit_ms") - F.col("first_read_ms") > ttl_ms
    if batch_id:
        given_up = spark.read.parquet(f"{base}/expired").filter(F.col("batch_id") < batch_id)
        given_up = given_up.select("txn_id").join(txns.select("txn_id"), "txn_id").distinct().withColumn("_given_up", F.lit(True))
        txns, late = txns.join(given_up, "txn_id", "left"), late | F.col("_given_up")
    return txns.withColumn("forced_reason", F.when(late, F.lit(schemas.EXPIRED)))


def _decide(spark: SparkSession, base: str, txns: DataFrame, last_write: DataFrame, batch_id: int) -> DataFrame:
    """Verdicts of the transactions that no earlier batch judged."""
    new = txns.join(_judged_before(spark, base, txns, batch_id), "txn_id", "left_anti").select(
        "txn_id",
        "commit_ms",
        F.transform("reads", lambda r: F.struct(r["key"].alias("key"), r["read_ms"].alias("at"))).alias("reads"),
        "writes",
        "forced_reason",
    )
    return validate(new, mode=READ_TIME, initial_last_write=last_write).verdicts


def _batch(
    spark: SparkSession, state: StreamRun, accounts: DataFrame | None, batch: DataFrame, batch_id: int, delay_ms: int, ttl_ms: int | None = None
) -> None:
    base = state.out_dir
    released = release(spark, state, batch, batch_id, delay_ms, ttl_ms)
    earlier = _carried_into(spark, base, batch_id).persist()
    last_write = earlier.select("key", F.col("version").alias("last_write"))
    txns = reduce_gathered(released.transactions, with_first_read=True, keep=("minted", "commits"))
    if ttl_ms is None:
        txns = txns.withColumn("forced_reason", F.lit(None).cast("string"))
    else:
        txns = _with_expiry(spark, base, txns, ttl_ms, batch_id)
        write_batch(released.expired, base, "expired", batch_id)
    txns = txns.persist()
    if txns.isEmpty():
        decided = no_rows(spark, "txn_id string, status int, reason string")
    else:
        decided = _decide(spark, base, txns, last_write, batch_id)
    verdicts = decided.select("txn_id", F.col("status").alias("_s"), F.col("reason").alias("_r"))
    decided_txns = txns.join(verdicts, "txn_id", "left").persist()
    commit_rows = decided_txns.select("txn_id", "minted", "commit_ms", "commit_uid", "_s", "_r", F.inline("commits"))
    # a transaction without a verdict here got it in an earlier batch, so its COMMIT is a second one
    counting = F.col("_s").isNotNull() & (F.col("ts_ms") == F.col("commit_ms")) & (F.col("uid") == F.col("commit_uid"))
    judged = commit_rows.select(
        F.when(~F.col("minted"), F.col("txn_id")).alias("txn_id"),
        "uid",
        "request_uid",
        F.col("ts_ms").alias("commit_ms"),
        F.when(counting, F.col("_s")).otherwise(F.lit(schemas.STATUS_REJECTED)).alias("status"),
        F.when(counting, F.col("_r")).otherwise(F.lit(schemas.DUPLICATE_COMMIT)).alias("reason"),
        F.col("txn_id").alias("_assigned"),
        "endpoint",
        "writes",
    )
    late = released.late.filter(F.col("type") == schemas.COMMIT).select(
        F.when(~F.col("minted"), F.col("txn_id")).alias("txn_id"),
        "uid",
        "request_uid",
        F.col("ts_ms").alias("commit_ms"),
        F.lit(schemas.STATUS_REJECTED).alias("status"),
        F.lit(schemas.DUPLICATE_COMMIT).alias("reason"),
        F.col("txn_id").alias("_assigned"),
        "endpoint",
        "writes",
    )
    all_commits = judged.unionByName(late)
    # 1. verdicts first
    write_batch(all_commits.select(*VERDICTS.fieldNames()), base, "verdicts", batch_id)
    # 2. accepted writes
    accepted = decided_txns.filter(F.col("_s") == schemas.STATUS_OK)
    history = accepted.select("txn_id", "commit_ms", F.inline("writes")).select(
        "key", F.col("value").alias("amount"), F.col("commit_ms").alias("version"), "txn_id"
    )
    write_batch(history, base, "history", batch_id)
    written = spark.read.schema(HISTORY).parquet(f"{base}/history/batch_id={batch_id}")
    known = earlier.unionByName(written)
    write_batch(_latest(known if batch_id % COMPACT_EVERY == 0 else written), base, "carried", batch_id)
    # 3. responses
    if accounts is not None:
        _respond(base, accounts, released.reads, known, all_commits, batch_id)
    for held in (decided_txns, txns, earlier, released.rows):
        held.unpersist()


def _respond(base: str, accounts: DataFrame, reads: DataFrame, known: DataFrame, all_commits: DataFrame, batch_id: int) -> None:
    """Answer the released READs of a batch from the writes ``known`` so far, and its COMMITs."""
    reads = reads.filter(non_empty("request_uid")).select(
        "txn_id",
        "request_uid",
        "endpoint",
        "ts_ms",
        "read_keys",
        F.sha2(F.to_json(F.struct("txn_id", "uid", "request_uid", "endpoint", "ts_ms", "read_keys")), 256).alias("_rid"),
    )
    # reads lie behind all writes of earlier batches, so of those the last per key is enough
    per_read = answer_reads(reads, known, accounts)
    read_resp = reads.join(per_read, "_rid", "left").select(
        "endpoint",
        "request_uid",
        "txn_id",
        F.lit(schemas.STATUS_NONE).alias("status"),
        F.coalesce(
            F.transform("_kv", lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))),
            F.array().cast(WRITES_TYPE),
        ).alias("key_values"),
    )
    commit_resp = all_commits.filter(non_empty("request_uid")).select(
        "endpoint",
        "request_uid",
        F.col("_assigned").alias("txn_id"),
        "status",
        F.coalesce(F.col("writes"), F.array().cast(WRITES_TYPE)).alias("key_values"),
    )
    write_batch(read_resp.unionByName(commit_resp), base, "responses", batch_id)


def process_request_stream(
    spark: SparkSession,
    source: str,
    accounts: DataFrame | None,
    out_dir: str,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_bytes_per_trigger: int = DEFAULT_INTAKE_BYTES,
    flush: bool = False,
    ttl_ms: int | None = None,
) -> StreamRun:
    """Run the dataflow over the request stream of ``source`` starting from ``accounts``;
    outputs ``verdicts``, ``history`` and ``responses`` below ``out_dir``.  A rerun with the
    same ``out_dir`` goes on where the last one stopped.  ``flush`` decides the last
    commits, at the end of all input.

    With ``ttl_ms``, a transaction whose COMMIT comes more than that after its first READ is
    rejected as expired.  Without ``accounts`` there are no responses."""
    base = out_dir.rstrip("/")
    beat = f"{base}/_heartbeat"
    heartbeat = _heartbeat(spark, beat)
    if accounts is not None:
        accounts = accounts.select("key", "amount", "version")

    def build() -> DataFrame:
        return identified_stream(_source(spark, source, beat, max_bytes_per_trigger), delay_ms)

    state = StreamRun(out_dir=base)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _batch(spark, state, accounts, batch, batch_id, delay_ms, ttl_ms)

    return run(spark, build, sink, f"{base}/_checkpoint", state, heartbeat=heartbeat if flush else None)


def store_output(spark: SparkSession, out_dir: str, accounts: DataFrame) -> DataFrame:
    """The account store after everything the stream has processed."""
    history = read_output(spark, out_dir, "history", HISTORY)
    return apply_history(accounts, history)


def verdicts_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "verdicts", VERDICTS)


def responses_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "responses", RESPONSES)
