"""The request log as an unbounded stream: the same clean log as the batch read.

Redelivered copies are exact repeats, so they carry the same ``ts_ms``; they are
recognised within the watermark delay by the rows that earlier batches brought in it.
Rows that cannot be processed go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.sources.requests import invalid_reason
from txnflow.streaming.runner import DEFAULT_INTAKE_BYTES, StreamRun, file_stream, read_output, run, take_in, write_batch

DEFAULT_DELAY_MS = 120_000


def with_event_time(requests: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Add ``event_time`` (``ts_ms`` as a UTC timestamp, exact to the millisecond) and a
    watermark trailing the greatest event time by ``delay_ms``."""
    return requests.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark(
        "event_time", f"{delay_ms} milliseconds"
    )


def stream_requests(
    spark: SparkSession,
    source: str,
    out_dir: str,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_bytes_per_trigger: int = DEFAULT_INTAKE_BYTES,
) -> StreamRun:
    """Ingest ``source`` as a stream into ``<out_dir>/clean`` (with ``event_time``) and
    ``<out_dir>/quarantine``; rerunning with the same ``out_dir`` resumes."""
    base = out_dir.rstrip("/")
    state = StreamRun(out_dir=base)

    def build() -> DataFrame:
        stream = file_stream(spark, source, schemas.REQUESTS, max_bytes_per_trigger)
        return with_event_time(stream.select(*schemas.REQUEST_COLUMNS), delay_ms)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = take_in(spark, state, batch, batch_id, delay_ms, "ts_ms").rows
        # few rows are unusable, so what is filtered twice is the input and not a copy of it
        write_batch(rows.filter(invalid_reason(rows).isNull()), base, "clean", batch_id)
        unusable = rows.withColumn("reason", invalid_reason(rows)).filter(F.col("reason").isNotNull())
        write_batch(unusable.drop("event_time"), base, "quarantine", batch_id)

    return run(spark, build, sink, f"{base}/_checkpoint", state)


def clean_output(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([*schemas.REQUESTS.fields, T.StructField("event_time", T.TimestampType())])
    return read_output(spark, out_dir, "clean", schema)
