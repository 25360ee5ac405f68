"""Running file-stream jobs to completion, idempotently, and counting late rows.

Every job here reads a folder of Parquet files as a stream with a declared schema
and a bound on bytes per trigger (so many small files make no more batches than a few
large ones; a batch has one file at least), keeps its progress under ``checkpointLocation``
and writes each micro-batch with ``foreachBatch`` into ``<table>/batch_id=<n>``
with mode ``overwrite``.  A batch replayed after a failure therefore replaces its
own output instead of adding to it, and a restarted query resumes from its
checkpoint: no row is lost or written twice.

What a job holds from one batch to the next, such as open transactions, is a table like its
outputs: a batch reads what the one before it left, and writes what it leaves itself.  So
rows are grouped and joined in bulk, without a call per key, and no state store has to be opened
and saved in each partition, which would report on all partitions from every one of them.

``take_in`` keeps the watermark.  Rows behind it are dropped and counted; it trails the batches
*before* a row's own.  It also says where the watermark will be for the next batch: no row before
that can still come, so what lies before it is complete.  Exact repeats are known by the rows that
lie after it, which are few.

The watermark only moves with data, so the last windows and transactions of
a finite input stay buffered.  ``run`` can add a heartbeat: after the input has
been consumed, it writes one far-future row into a folder the stream also reads,
which moves the watermark past everything and releases what is left.  Everything that
comes later is then late, so this is for the end of all input only; a stream that goes
on later runs without it.

Every run adds a row to ``<out_dir>/late_rows``: how many batches it had, and how many rows
came behind the watermark and were dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# A time beyond any traffic (2100-01-01 UTC), used to flush a finished input.
HEARTBEAT_MS = 4102444800000
DEFAULT_INTAKE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Progress:
    json: str
    """Spark's report on a batch, with the rows that the batch left for the next one, and those it
    dropped, under ``stateOperators``."""


@dataclass
class StreamRun:
    out_dir: str
    batches: int = 0
    dropped_by_watermark: int = 0
    progress: list[Progress] = field(default_factory=list)
    held: dict[int, dict[str, int]] = field(default_factory=dict)
    """What ``take_in`` counted in each batch, until the batch is reported."""


@dataclass
class Intake:
    rows: DataFrame
    """The rows of a batch that are neither late nor repeats."""
    was: int
    """The watermark (ms) that the batch was read with."""
    now: int
    """The watermark that it leads to."""


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob that
    matches only it (file streams list a folder or a pattern, not a plain file)."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not where.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(where):
        return path
    folder, name = path.rsplit("/", 1)
    return f"{folder}/[{name[0]}]{name[1:]}"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_bytes_per_trigger: int = DEFAULT_INTAKE_BYTES) -> DataFrame:
    """A Parquet file stream with a declared schema and bounded intake per trigger."""
    path = stream_path(spark, path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path)
    )


def write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    """Replace the output of one micro-batch of one table."""
    df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{table}/batch_id={batch_id}")


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    # with a limit of 0, Spark leaves unions and joins with it out of the plan
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).limit(0)


def left_before(spark: SparkSession, out_dir: str, table: str, schema: StructType | str, batch_id: int) -> DataFrame:
    """What the batch before ``batch_id`` wrote to ``table``; nothing before the first."""
    if batch_id == 0:
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{table}/batch_id={batch_id - 1}")


def take_in(spark: SparkSession, run_state: StreamRun, batch: DataFrame, batch_id: int, delay_ms: int, *times: str, repeats: bool = True, by: str | None = None) -> Intake:
    """The rows of a batch that count: not behind the watermark and, unless ``repeats`` says that
    they do no harm, each only once in the whole stream.

    ``times`` has the event time of each input of the stream, null on rows of other inputs; the
    slowest input counts, and before all have sent something the watermark is 0.  ``by`` is a column
    that the caller groups by: rows are dealt out by it once, to find repeats and for what follows."""
    out = run_state.out_dir
    at = F.coalesce(*times)
    names = [f"latest_{i}" for i in range(len(times))]
    schema = ", ".join(f"{n} long" for n in names)
    before = (left_before(spark, out, "latest", schema, batch_id).first() if batch_id else None) or [None] * len(names)

    def watermark(latest: list) -> int:
        return 0 if None in latest else max(0, min(latest) - delay_ms)

    was = watermark(list(before))
    *here, dropped = batch.agg(*[F.max(t) for t in times], F.count_if(at < was)).first()
    latest = [max((t for t in both if t is not None), default=None) for both in zip(before, here)]
    now = watermark(latest)
    write_batch(spark.range(1, numPartitions=1).select(*[F.lit(t).cast("long").alias(n) for t, n in zip(latest, names)]), out, "latest", batch_id)
    run_state.held[batch_id] = {"numRowsTotal": 0, "numRowsDroppedByWatermark": dropped}
    rows = batch.filter(at >= was)
    if not repeats:
        return Intake(rows, was, now)

    seen = left_before(spark, out, "seen", batch.schema, batch_id)
    recent = rows.unionByName(seen).filter(at >= now).distinct()
    write_held(recent, run_state, "seen", batch_id)
    both = rows.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)))
    both = both.repartition(by) if by else both
    fresh = both.groupBy(*batch.columns).agg(F.min("_new").alias("_new")).filter("_new").drop("_new")
    return Intake(fresh, was, now)


def write_held(df: DataFrame, run_state: StreamRun, table: str, batch_id: int) -> None:
    """Write what a batch leaves for the next one, and count it."""
    rows = Observation()
    write_batch(df.observe(rows, F.count(F.lit(1)).alias("n")), run_state.out_dir, table, batch_id)
    run_state.held[batch_id]["numRowsTotal"] += rows.get["n"]


def read_output(spark: SparkSession, out_dir: str, table: str, schema: StructType) -> DataFrame:
    """Everything a stream wrote to ``table``, without the batch column."""
    df = spark.read.parquet(f"{out_dir.rstrip('/')}/{table}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def heartbeat_writer(spark: SparkSession, folder: str, row: tuple, schema: StructType) -> Callable[[], None]:
    """Create the folder of heartbeats, which a stream watches from its first batch, unless
    it exists, and return the function that adds the far-future row to it."""
    one = spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
    one.limit(0).write.mode("ignore").parquet(folder)

    def write() -> None:
        one.write.mode("append").parquet(folder)

    return write


def _reported(progress: list, held: dict[int, dict[str, int]]) -> list[Progress]:
    """Spark's reports on batches, with what the batches themselves counted."""
    reports = [json.loads(p.json) for p in progress]
    for r in reports:
        if r["batchId"] in held:
            r["stateOperators"] = [*r.get("stateOperators", []), held.pop(r["batchId"])]
    return [Progress(json.dumps(r)) for r in reports]


def _dropped(progress: list[Progress]) -> int:
    return sum(op["numRowsDroppedByWatermark"] for p in progress for op in json.loads(p.json)["stateOperators"])


def run(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    run_state: StreamRun,
    heartbeat: Callable[[], None] | None = None,
) -> StreamRun:
    """Run a stream until its input is consumed (``availableNow``), then, if given,
    write the heartbeat and run again from the checkpoint to release the rest."""

    def once() -> None:
        q: StreamingQuery = (
            build()
            .writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        run_state.progress.extend(_reported(q.recentProgress, run_state.held))
        run_state.batches += len(q.recentProgress)

    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "100000")
    once()
    if heartbeat is not None:
        heartbeat()
        once()
    run_state.dropped_by_watermark = _dropped(run_state.progress)
    counts = {"batches": run_state.batches, "dropped_by_watermark": run_state.dropped_by_watermark}
    counts = spark.range(1, numPartitions=1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()])
    counts.write.mode("append").parquet(f"{run_state.out_dir}/late_rows")
    return run_state
