"""Held-out accuracy and odd rows."""

from pyspark.sql import functions as F

from txnflow.llm.language import document_languages, predict, train

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = document_languages(spark, folder)
    labelled = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = got.join(labelled, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert got.where(F.crc32(F.col("doc_id").cast("string")) % 4 == 2).where("not held_out").count() == 0


def test_odd_rows(spark):
    words = {"xx": "abba kaba bakka ", "yy": "zorn mürz torz "}
    rows = [(i, words[x] * (i % 9 + 1), x, "s") for i in range(40) for x in words]
    rows += [(90, None, "xx", "s"), (91, "", "yy", "s"), (92, "12 !? ٣", None, "s"), (93, "abba " * 100_000, None, "s"), (None, "mürz", None, "s")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in predict(table, train(table)).collect()}
    assert [got[i].lang_pred for i in (90, 91, 92, 93, None)] == ["und", "und", "und", "xx", "yy"]
    assert got[90].score == 0 and 0.5 < got[93].score <= 1
    assert train(table.limit(0)) is None
    assert {r.lang_pred for r in predict(table, None).collect()} == {"und"}
