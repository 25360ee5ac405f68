"""Requests paired with their responses while both still arrive.

Each of the two streams has a latest event time of its own, and the watermark goes by the
slower one.  Unanswered requests and the responses that may still belong to one are held from one
batch to the next.  Once the watermark has passed a request's window, every response that could
have reached it is there: the request is reported, with the first of them or as timed out, and
is held no longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.operators.responses import DEFAULT_TIMEOUT_MS, first_in_time, sent_requests
from txnflow.sources.requests import invalid_reason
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
    write_held,
)

DEFAULT_DELAY_MS = 120_000
HEARTBEAT_ID = "heartbeat"

MATCHES = T.StructType(
    [
        T.StructField("request_uid", T.StringType()),
        T.StructField("sent_ms", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("response_ms", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("timed_out", T.BooleanType()),
    ]
)
# a request that was sent, or a response that arrived
MESSAGES = """request_uid string, type string, response_host string, response_port int, ts_ms bigint,
    arrival_ms bigint, status int"""


def messages(requests: DataFrame, received: DataFrame) -> DataFrame:
    """Usable requests and all responses in one stream."""
    # others want no response, but their times count for the watermark
    valid = requests.filter(invalid_reason(requests).isNull())
    asked = valid.select("request_uid", "type", "response_host", "response_port", "ts_ms")
    return asked.unionByName(received.select("request_uid", "arrival_ms", "status"), allowMissingColumns=True)


def match_responses_stream(
    spark: SparkSession,
    requests: str,
    received: str,
    out_dir: str,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_bytes_per_trigger: int = DEFAULT_INTAKE_BYTES,
    flush: bool = False,
) -> StreamRun:
    """Pair the request stream with the response stream into ``<out_dir>/matches``.  A rerun with
    the same ``out_dir`` goes on where the last one stopped; ``flush`` reports the last requests,
    at the end of all input."""
    base = out_dir.rstrip("/")
    asked_beat, told_beat = f"{base}/_heartbeat_requests", f"{base}/_heartbeat_responses"
    ends = [
        heartbeat_writer(spark, asked_beat, (0, None, "heartbeat", 0, None, schemas.UNKNOWN, None, None, HEARTBEAT_MS), schemas.REQUESTS),
        heartbeat_writer(spark, told_beat, (HEARTBEAT_ID, "heartbeat", None, 0, None, HEARTBEAT_MS), schemas.RECEIVED_RESPONSES),
    ]
    state = StreamRun(out_dir=base)

    def build() -> DataFrame:
        asked = file_stream(spark, requests, schemas.REQUESTS, max_bytes_per_trigger).unionByName(file_stream(spark, asked_beat, schemas.REQUESTS))
        told = file_stream(spark, received, schemas.RECEIVED_RESPONSES, max_bytes_per_trigger)
        return messages(asked, told.unionByName(file_stream(spark, told_beat, schemas.RECEIVED_RESPONSES)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        taken = take_in(spark, state, batch, batch_id, delay_ms, "ts_ms", "arrival_ms", repeats=False)
        rows = taken.rows.unionByName(left_before(spark, base, "held", MESSAGES, batch_id))
        rows = rows.filter(F.col("type").isNull() | F.col("type").isin(schemas.READ, schemas.COMMIT))
        complete = F.col("ts_ms") + timeout_ms < taken.now
        told = rows.filter(F.col("arrival_ms").isNotNull())
        write_batch(first_in_time(sent_requests(rows.filter(complete)), told, timeout_ms), base, "matches", batch_id)
        # a response stays while a request it may belong to is held or can still come
        write_held(rows.filter(~complete | (F.col("arrival_ms") + timeout_ms >= taken.now)), state, "held", batch_id)

    def end() -> None:
        for write in ends:
            write()

    return run(spark, build, sink, f"{base}/_checkpoint", state, heartbeat=end if flush else None)


def matches_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "matches", MATCHES)
