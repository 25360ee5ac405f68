"""The whole transaction dataflow over a stored request log, with durable outputs.

Order of writes: quarantined rows, then verdicts, then the account store and the
responses.  Every output is written with ``mode("overwrite")`` into the folder of
the run, so rerunning on the same input gives the same tables instead of
appending copies.  Verdicts are read back from their table before anything that
depends on them is written, which makes them durable first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnflow.plans import request_log as rl
from txnflow.sources import requests as src
from txnflow.sources import tables


@dataclass
class RunOutputs:
    verdicts: DataFrame
    accounts: DataFrame
    responses: DataFrame
    quarantine: DataFrame


def process_requests(raw_requests: DataFrame, accounts: DataFrame, out_dir: str) -> RunOutputs:
    """Validate the log's commits, apply accepted writes to ``accounts`` and answer
    requests; write ``quarantine``, ``verdicts``, ``accounts`` and ``responses``
    (a folder per endpoint) below ``out_dir``."""
    spark = raw_requests.sparkSession
    base = out_dir.rstrip("/")
    src.write_quarantine(raw_requests, f"{base}/quarantine")
    lv = rl.judge_request_log(src.clean_requests(raw_requests))
    lv.rows.write.mode("overwrite").parquet(f"{base}/verdicts")
    verdicts = spark.read.parquet(f"{base}/verdicts")
    rl.store_after(lv, accounts).write.mode("overwrite").parquet(f"{base}/accounts")
    responses = rl.build_responses(lv, rl.merged_requests(lv, accounts))
    rl.write_responses(responses, f"{base}/responses")
    return RunOutputs(
        verdicts=verdicts,
        accounts=spark.read.parquet(f"{base}/accounts"),
        responses=spark.read.schema(responses.schema).parquet(f"{base}/responses"),
        quarantine=spark.read.parquet(f"{base}/quarantine"),
    )


def run_request_log(spark: SparkSession, base_dir: str, out_dir: str) -> RunOutputs:
    """``process_requests`` over the ``requests`` and ``accounts`` tables of ``base_dir``."""
    return process_requests(
        tables.read_raw_requests(spark, base_dir), tables.read_accounts(spark, base_dir), out_dir
    )
