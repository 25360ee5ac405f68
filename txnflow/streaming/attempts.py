"""Load figures on the attempts stream, emitted as windows close.

Event time is ``end_ms``.  Exact repeats within the watermark delay count once.
Windows are 30 s long and start every 5 s, as in ``txnflow.operators.metrics``: a window is
written once, when the watermark passes its end.  Rows are first aggregated in panes of
5 s, and panes are put together to windows, so no row is copied into the six windows that
hold it.  From one batch to the next go the panes of windows that are still open.

Latency needs each transfer's first attempt and its first success, which arrive
as separate rows.  A table with one row per open transfer holds them until the watermark
passes the first success; the transfer then gives one latency sample, and its row stays
for a while so that later rows of the transfer are ignored.  A pane of samples holds sums and a
KLL quantile sketch, and both merge into those of a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.functions.columns import floor_to
from txnflow.operators.metrics import QUANTILES, SLIDE_MS, WINDOW_MS, sample_deviation, window_starts
from txnflow.streaming.runner import (
    DEFAULT_INTAKE_BYTES,
    HEARTBEAT_MS,
    Intake,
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

DEFAULT_DELAY_MS = 150_000
DAY_MS = 24 * 3_600_000
HEARTBEAT_ID = "heartbeat"
# ranks are off by about 0.1% of a window's samples
SKETCH_SIZE = 4096


def _attempts(spark: SparkSession, source: str, beat: str, max_bytes_per_trigger: int) -> DataFrame:
    return file_stream(spark, source, schemas.ATTEMPTS, max_bytes_per_trigger).unionByName(file_stream(spark, beat, schemas.ATTEMPTS))


def _open_panes(panes: DataFrame, now: int) -> DataFrame:
    """Panes of windows that the watermark ``now`` hasn't passed."""
    return panes.filter(F.col("pane") + WINDOW_MS > now)


def _closed_windows(panes: DataFrame, taken: Intake, *sums: Column) -> DataFrame:
    """The sliding windows whose end the watermark passes with this batch, from their panes."""
    end = F.col("window_start") + WINDOW_MS
    copies = panes.withColumn("window_start", F.explode(window_starts("pane"))).filter((end > taken.was) & (end <= taken.now))
    return copies.groupBy("window_start").agg(*sums)


PANES = "pane long, committed long, rejected long"


def throughput_panes(attempts: DataFrame) -> DataFrame:
    ended = attempts.filter(F.col("status").isin(schemas.STATUS_OK, schemas.STATUS_REJECTED))
    return ended.groupBy(floor_to("end_ms", SLIDE_MS).alias("pane")).agg(
        F.count_if(F.col("status") == schemas.STATUS_OK).alias("committed"),
        F.count_if(F.col("status") == schemas.STATUS_REJECTED).alias("rejected"),
    )


def throughput_stats_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_bytes_per_trigger: int = DEFAULT_INTAKE_BYTES,
    flush: bool = False,
) -> StreamRun:
    """Write closed windows of attempt rates to ``<out_dir>/windows``; a rerun with the same
    ``out_dir`` goes on where the last one stopped.  ``flush`` closes the last windows, at
    the end of all input."""
    base = out_dir.rstrip("/")
    beat = f"{base}/_heartbeat"
    heartbeat = heartbeat_writer(spark, beat, (HEARTBEAT_ID, 0, HEARTBEAT_MS, HEARTBEAT_MS, None), schemas.ATTEMPTS)
    state = StreamRun(out_dir=base)

    def sink(batch: DataFrame, batch_id: int) -> None:
        taken = take_in(spark, state, batch, batch_id, delay_ms, "end_ms")
        panes = throughput_panes(taken.rows).unionByName(left_before(spark, base, "panes", PANES, batch_id)).persist()
        write_held(_open_panes(panes, taken.now), state, "panes", batch_id)
        seconds = F.lit(WINDOW_MS / 1000.0)
        rates = [(F.sum(c) / seconds).alias(f"{c}_per_sec") for c in ("committed", "rejected")]
        write_batch(_closed_windows(panes, taken, *rates), base, "windows", batch_id)
        panes.unpersist()

    return run(
        spark, lambda: _attempts(spark, source, beat, max_bytes_per_trigger), sink, f"{base}/_checkpoint", state, heartbeat=heartbeat if flush else None
    )


THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("committed_per_sec", T.DoubleType()),
        T.StructField("rejected_per_sec", T.DoubleType()),
    ]
)

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("transfer_id", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("latency_ms", T.LongType()),
    ]
)
TRANSFERS = """transfer_id string, first struct<attempt:int,start_ms:bigint>, ok struct<attempt:int,end_ms:bigint>,
    last_ms bigint, done boolean"""
SAMPLE_PANES = "pane long, n long, s decimal(38,0), ss decimal(38,0), sketch binary"


def open_transfers(attempts: DataFrame, held: DataFrame) -> DataFrame:
    """Per transfer, its lowest attempt, its lowest successful one and the end of its last,
    from new attempts and what was ``held`` of earlier ones.  Repeated attempts change nothing."""
    new = attempts.select(
        "transfer_id",
        F.struct("attempt", "start_ms").alias("first"),
        F.when(F.col("status") == schemas.STATUS_OK, F.struct("attempt", "end_ms")).alias("ok"),
        F.col("end_ms").alias("last_ms"),
        F.lit(False).alias("done"),
    )
    return new.unionByName(held).groupBy("transfer_id").agg(
        F.min("first").alias("first"), F.min("ok").alias("ok"), F.max("last_ms").alias("last_ms"), F.max("done").alias("done")
    )


def sample_panes(samples: DataFrame) -> DataFrame:
    x = F.col("latency_ms").cast("decimal(19,0)")
    return samples.groupBy(floor_to("t", SLIDE_MS).alias("pane")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).cast("decimal(38,0)").alias("s"),
        F.sum(x * x).cast("decimal(38,0)").alias("ss"),
        F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("sketch"),
    )


def latency_windows(panes: DataFrame, taken: Intake) -> DataFrame:
    """Window statistics of latency samples; each quantile is a sample of about its rank."""
    agg = _closed_windows(
        panes,
        taken,
        F.sum("n").alias("transfers"),
        F.sum("s").cast("decimal(19,0)").alias("_s"),
        F.sum("ss").alias("_ss"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("_sketch"),
    )
    return agg.select(
        "window_start",
        "transfers",
        (F.col("_s").cast("double") / F.col("transfers")).alias("latency_mean"),
        sample_deviation(F.col("transfers"), F.col("_s"), F.col("_ss")).alias("latency_stddev"),
        *[F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES],
    )


def latency_stats_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_bytes_per_trigger: int = DEFAULT_INTAKE_BYTES,
    flush: bool = False,
) -> StreamRun:
    """Write latency samples of committed transfers to ``<out_dir>/samples`` and the statistics of
    closed windows to ``<out_dir>/windows``.  A rerun with the same ``out_dir`` goes on
    where the last one stopped; ``flush`` closes the last windows, at the end of all input."""
    base = out_dir.rstrip("/")
    beat = f"{base}/_heartbeat"
    heartbeat = heartbeat_writer(spark, beat, (HEARTBEAT_ID, 1, HEARTBEAT_MS, HEARTBEAT_MS, None), schemas.ATTEMPTS)
    state = StreamRun(out_dir=base)

    def sink(batch: DataFrame, batch_id: int) -> None:
        taken = take_in(spark, state, batch, batch_id, delay_ms, "end_ms", repeats=False)
        now, ok_ms = taken.now, F.col("ok.end_ms")
        sampled = F.coalesce(~F.col("done") & (ok_ms < now), F.lit(False))
        transfers = open_transfers(taken.rows, left_before(spark, base, "transfers", TRANSFERS, batch_id))
        transfers = transfers.withColumn("sampled", sampled).persist()
        samples = transfers.filter("sampled").select("transfer_id", ok_ms.alias("t"), (ok_ms - F.col("first.start_ms")).alias("latency_ms"))
        write_batch(samples, base, "samples", batch_id)
        # without a success and any further attempt for a day, or decided so long ago that a repeat of any attempt is late
        over = F.when(F.col("done") | F.col("sampled"), F.col("last_ms") + 2 * delay_ms < now).otherwise(ok_ms.isNull() & (F.col("last_ms") + DAY_MS < now))
        held = transfers.filter(~over).withColumn("done", F.col("done") | F.col("sampled")).drop("sampled")
        write_held(held, state, "transfers", batch_id)
        transfers.unpersist()

        samples = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{base}/samples/batch_id={batch_id}")
        panes = sample_panes(samples).unionByName(left_before(spark, base, "panes", SAMPLE_PANES, batch_id)).persist()
        write_held(_open_panes(panes, now), state, "panes", batch_id)
        write_batch(latency_windows(panes, taken), base, "windows", batch_id)
        panes.unpersist()

    return run(
        spark, lambda: _attempts(spark, source, beat, max_bytes_per_trigger), sink, f"{base}/_checkpoint", state, heartbeat=heartbeat if flush else None
    )


LATENCY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("transfers", T.LongType()),
        T.StructField("latency_mean", T.DoubleType()),
        T.StructField("latency_stddev", T.DoubleType()),
        T.StructField("latency_p50", T.DoubleType()),
        T.StructField("latency_p99", T.DoubleType()),
        T.StructField("latency_p999", T.DoubleType()),
    ]
)


def windows_output(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    return read_output(spark, out_dir, "windows", schema)
