"""Transactions gathered from the request stream.

Requests wait in ``held``, which each micro-batch reads from the one before it, until the
watermark passes them.  A batch then releases

* each READ that the watermark has passed, singly, so a read is answered only once every
  transaction that committed before it has been judged;
* each transaction whose counting COMMIT the watermark has passed, with all its requests;
* requests that came for a transaction already released: ``late`` READs and COMMITs (the
  latter are rejected as duplicates).

Exact repeats are dropped, and so is what comes behind the watermark.  Once released, a transaction's
requests are held no longer.  A small marker stays until the watermark is twice the delay past
the transaction's last request.  A COMMIT that comes after the marker has gone makes a
transaction of its own, which readers of the output recognise by its id.

A transaction without a COMMIT is held as long as it takes.  Only with a ``ttl_ms`` does it
expire that long after its first READ: its reads are dropped, and an ``expired`` row
keeps its id, so that a COMMIT is known to be too late however long afterwards it comes.

Because the watermark releases transactions in commit-time order, every
micro-batch holds a contiguous slice of commit time.  Judging each slice with the
last-write index carried over from earlier slices therefore gives the same
verdicts as judging the whole log at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.functions.columns import endpoint
from txnflow.operators.requests import assign_txn_ids, counting_commit, reduce_gathered
from txnflow.sources.requests import invalid_reason
from txnflow.streaming.requests import with_event_time
from txnflow.streaming.runner import (
    DEFAULT_INTAKE_BYTES,
    HEARTBEAT_MS,
    StreamRun,
    file_stream,
    heartbeat_writer,
    left_before,
    read_output,
    run,
    take_in,
    write_batch,
)

DEFAULT_DELAY_MS = 120_000
# In place of a request type: the transaction has been released.
RELEASED = "RELEASED"

REQUEST = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("minted", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("request_uid", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("read_keys", T.ArrayType(T.StringType())),
        T.StructField("writes", T.ArrayType(schemas.WRITE_ENTRY)),
    ]
)


@dataclass
class Released:
    reads: DataFrame
    """READs that the watermark has passed, in the columns of ``REQUEST``."""
    late: DataFrame
    """READs and COMMITs of transactions that an earlier batch released."""
    transactions: DataFrame
    """txn_id, minted, commits (sorted), read_rows and the counting COMMIT ``c``."""
    expired: DataFrame
    """txn_id and first_read_ms of transactions given up."""
    rows: DataFrame
    """What all of these are taken from, persisted until the batch is done."""


def identified_stream(stream: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Valid requests of a stream with transaction ids."""
    valid = stream.select(*schemas.REQUEST_COLUMNS)
    valid = valid.filter(invalid_reason(valid).isNull())
    rows = assign_txn_ids(valid).withColumn("endpoint", endpoint()).select(*REQUEST.fieldNames())
    return with_event_time(rows, delay_ms)


def release(spark: SparkSession, state: StreamRun, batch: DataFrame, batch_id: int, delay_ms: int, ttl_ms: int | None = None) -> Released:
    """Release what the watermark has passed after a batch of ``identified_stream``, and hold the rest."""
    is_read, is_commit, marker = (F.col("type") == t for t in (schemas.READ, schemas.COMMIT, RELEASED))
    base = state.out_dir
    taken = take_in(spark, state, batch.select(*REQUEST.fieldNames()), batch_id, delay_ms, "ts_ms", by="txn_id")
    was, now = taken.was, taken.now
    new = taken.rows.withColumn("new", F.lit(True))
    held = left_before(spark, base, "held", REQUEST, batch_id).withColumn("new", F.lit(False))
    of_txn = Window.partitionBy("txn_id")
    read_ms = F.when(is_read, F.col("ts_ms"))
    rows = held.unionByName(new).select(
        "*",
        F.max(marker).over(of_txn).alias("gone"),
        F.min(F.when(is_commit, F.col("ts_ms"))).over(of_txn).alias("commit_ms"),
        F.min(read_ms).over(of_txn).alias("first_read_ms"),
        F.max(read_ms).over(of_txn).alias("last_read_ms"),
    )
    released = rows.filter(is_read | is_commit | marker).persist()
    complete = ~F.col("gone") & F.coalesce(F.col("commit_ms") < now, F.lit(False))
    # at the end of all input, nothing can come too late any more
    given_up = F.lit(False)
    if ttl_ms is not None and now < HEARTBEAT_MS - delay_ms:
        waits = F.col("commit_ms").isNull() & (F.col("last_read_ms") < now)
        given_up = ~F.col("gone") & ~F.col("minted") & waits & (F.col("first_read_ms") + ttl_ms < now)
    rows = released.withColumn("complete", complete).withColumn("given_up", given_up)

    request = REQUEST.fieldNames()
    passed = F.col("ts_ms") < now
    # a held READ before the last watermark was released with it
    reads = rows.filter(is_read & passed & (F.col("new") | (F.col("ts_ms") >= was)))
    commit = F.struct("ts_ms", "uid", "request_uid", "writes", "endpoint")
    transactions = rows.filter("complete").groupBy("txn_id").agg(
        F.first("minted").alias("minted"),
        F.array_sort(F.collect_list(F.when(is_commit, commit))).alias("commits"),
        F.collect_list(F.when(is_read, F.struct("ts_ms", F.col("read_keys").alias("keys")))).alias("read_rows"),
    )
    open_ = ~F.col("gone") & ~F.col("complete") & ~F.col("given_up") & ~(F.col("minted") & is_read)
    markers = rows.filter("(gone or complete) and not minted").groupBy("txn_id").agg(F.max("ts_ms").alias("ts_ms"))
    markers = markers.filter(F.col("ts_ms") + 2 * delay_ms >= now).select(
        *[{"txn_id": F.col(c), "ts_ms": F.col(c), "minted": F.lit(False), "type": F.lit(RELEASED)}.get(c, F.lit(None)).cast(REQUEST[c].dataType).alias(c) for c in request]
    )
    write_batch(rows.filter(open_ | (is_read & ~passed)).select(*request).unionByName(markers), base, "held", batch_id)
    return Released(
        reads=reads.select(*request),
        late=rows.filter("new and gone").select(*request),
        transactions=transactions.withColumn("c", counting_commit("commits")),
        expired=rows.filter("given_up").select("txn_id", "first_read_ms").distinct(),
        rows=released,
    )


GATHERED = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("commit_ms", T.LongType()),
        T.StructField("commit_uid", T.LongType()),
        T.StructField("request_uid", T.StringType()),
        T.StructField("reads", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("read_ms", T.LongType())]))),
        T.StructField("writes", T.ArrayType(schemas.WRITE_ENTRY)),
        T.StructField("late_reads", T.LongType()),
    ]
)


def _heartbeat(spark: SparkSession, folder: str):
    row = (0, None, "heartbeat", 0, None, schemas.UNKNOWN, None, None, HEARTBEAT_MS)
    return heartbeat_writer(spark, folder, row, schemas.REQUESTS)


def _source(spark: SparkSession, source: str, beat: str, max_bytes_per_trigger: int) -> DataFrame:
    return file_stream(spark, source, schemas.REQUESTS, max_bytes_per_trigger).unionByName(
        file_stream(spark, beat, schemas.REQUESTS)
    )


def gather_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_bytes_per_trigger: int = DEFAULT_INTAKE_BYTES,
    flush: bool = False,
) -> StreamRun:
    """Gather transactions from the request stream into ``<out_dir>/transactions``;
    READs go on singly to ``<out_dir>/reads``; rows for released transactions to
    ``<out_dir>/late``.  ``flush`` releases what is still held: only for the end of all
    input, as later requests would count as late."""
    base = out_dir.rstrip("/")
    beat = f"{base}/_heartbeat"
    heartbeat = _heartbeat(spark, beat)
    state = StreamRun(out_dir=base)

    def build() -> DataFrame:
        return identified_stream(_source(spark, source, beat, max_bytes_per_trigger), delay_ms)

    def sink(batch: DataFrame, batch_id: int) -> None:
        released = release(spark, state, batch, batch_id, delay_ms)
        write_batch(reduce_gathered(released.transactions), base, "transactions", batch_id)
        write_batch(released.reads, base, "reads", batch_id)
        write_batch(released.late, base, "late", batch_id)
        released.rows.unpersist()

    return run(spark, build, sink, f"{base}/_checkpoint", state, heartbeat=heartbeat if flush else None)


def gathered_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The transactions a gather stream released, with READs that came after their
    release added to ``late_reads``.  Of a transaction released again, because a second
    COMMIT came long after the first, the first release counts."""
    txns = read_output(spark, out_dir, "transactions", GATHERED)
    first = F.min_by(F.struct(*GATHERED.fieldNames()), F.struct("commit_ms", "commit_uid"))
    txns = txns.groupBy(F.col("txn_id").alias("_id")).agg(first.alias("first")).select("first.*")
    late = (
        read_output(spark, out_dir, "late", REQUEST)
        .filter(F.col("type") == schemas.READ)
        .groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("_late"))
    )
    return txns.join(late, "txn_id", "left").select(
        *[c for c in GATHERED.fieldNames() if c != "late_reads"],
        (F.col("late_reads") + F.coalesce("_late", F.lit(0))).alias("late_reads"),
    )
