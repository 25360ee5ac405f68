"""Held-out grades and odd rows.  Texts and ratings are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from txnflow.llm.quality import fit, grade_texts, keep_good, label_grades, terms, train

SCHEMA = "doc_id long, text string, grade int, at_least string"


def made_up(rng, grade):
    words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(5, 200))]
    for fault in ["awful", "!!"][: 2 - grade]:
        words[rng.randrange(len(words))] += f" {fault} "
    return " ".join(words)


def test_grades_of_new_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, g := rng.choice([0, 1, 2, 2, 2])), g, "x") for i in range(900)]
    rows += [(9001, None, 2, "x"), (9002, "no grade", None, "x"), (9003, "", 2, "x"), (None, "word1 awful !!", None, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    model = train(table, table.select("doc_id", "grade").where("doc_id < 700 or doc_id > 9000"))
    assert (np.diff(model.thresholds) > 0).all() and (model.weights <= 0).all()
    got = {r.doc_id: r for r in grade_texts(table, model).collect()}
    new = [(got[i].expected_grade, g) for i, _, g, _ in rows[700:900]]
    assert np.mean([round(e) == g for e, g in new]) > 0.95
    assert all(r.at_least[0] >= r.at_least[1] for r in got.values())
    assert got[None].expected_grade < 1 < got[9001].expected_grade
    kept = keep_good(table, model)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.at_least[-1] >= 0.7 * model.faultless}
    assert train(table, table.limit(0)) is None and keep_good(table, None).count() == len(rows)
    assert {r.expected_grade for r in grade_texts(table, None).collect()} == {None}


def test_repetition_lowers_the_grade(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(20, 100))]
        if i % 6 == 0:  # one word, again and again
            words[3:3] = [rng.choice(words)] * rng.randrange(12, 60)
        elif i % 6 == 1:  # one line, again and again
            words += (words[:7] + ["\n"]) * rng.randrange(12, 60)
        rows.append((i, " ".join(words), 0 if i % 6 < 2 else 1, None))
    table = spark.createDataFrame(rows, SCHEMA)
    kept = keep_good(table.where("doc_id >= 400"), train(table, table.select("doc_id", "grade").where("doc_id < 400")))
    assert {r.doc_id for r in kept.collect()} == {i for i, _, grade, _ in rows if i >= 400 and grade}


def test_few_ratings(spark):
    rng = random.Random(7)
    clean = [" ".join(f"word{rng.randrange(300)}" for _ in range(30)) for _ in range(60)]
    rows = [(i, t if i % 2 else f"{t} awful", 1 if i % 2 else 0, None) for i, t in enumerate(clean)]
    table = spark.createDataFrame(rows, SCHEMA)
    for rated in (14, 30):
        model = train(table, table.select("doc_id", "grade").where(f"doc_id < {rated}"))
        kept = {r.doc_id for r in keep_good(table.where("doc_id >= 30"), model).collect()}
        assert kept == set(range(31, 60, 2))
    # half of the grades are the best, and nothing tells which
    model = fit([np.array([1, 2])] * 30, np.array([0, 1] * 15))
    assert keep_good(table, model).count() == len(rows)


def test_few_labelled_documents(spark, data_dir):
    small, large = f"{data_dir}/sf0.001", f"{data_dir}/sf0.1"
    model = train(spark.read.parquet(f"{small}/documents.parquet"), label_grades(spark.read.parquet(f"{small}/labels.parquet")))
    labels = spark.read.parquet(f"{large}/labels.parquet")
    rated = spark.read.parquet(f"{large}/documents.parquet").join(label_grades(labels), "doc_id")
    kept = [r.grade for r in keep_good(rated, model).select("grade").collect()]
    grades = [r.grade for r in rated.select("grade").collect()]
    assert kept.count(2) > 0.98 * grades.count(2)
    assert len(kept) - kept.count(2) < 0.5 * (len(grades) - grades.count(2))


def test_fit_without_signal_gives_the_mean_grade():
    model = fit([np.array([1, 2])] * 30, np.array([0, 1, 2] * 10))
    assert np.allclose(model.above(pa.array(["x"])), [[2 / 3, 1 / 3]], atol=0.02)
    assert terms(pa.array(["", None]))[0].tolist() == []


def test_labelled_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rated = label_grades(spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = documents.join(rated, "doc_id").where("doc_id % 4 = 1")
    kept = {r.doc_id for r in keep_good(held_out, train(documents, rated.where("doc_id % 4 <> 1"))).select("doc_id").collect()}
    good = [r.doc_id in kept for r in held_out.where("grade = 2").select("doc_id").collect()]
    bad = [r.doc_id in kept for r in held_out.where("grade < 2").select("doc_id").collect()]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1
