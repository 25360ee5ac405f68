"""From raw documents to token ids: select, deduplicate, mask, mix and encode.

Each stage takes the Spark session, the documents that the one before it kept, and the
folder of input tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import bpe, mixing, personal_data, quality, simhash_dedup
from txnflow.session import ensure_checkpoint_dir


def _with_length(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the rated ones finds poor or toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train(docs, quality.label_grades(labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_first_of_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in place of each piece of personal data."""
    return _with_length(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; each row is a piece of a document."""
    return _with_length(mixing.mixed_texts(docs, mixing.plan_mix(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, as little-endian unsigned 32-bit integers."""
    ids = bpe.encode_texts(docs, bpe.word_tokenizer_file())
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; each one's result is written and read again.

    The tables lie in a new folder below ``spark.checkpoint.dir``, where they stay.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
