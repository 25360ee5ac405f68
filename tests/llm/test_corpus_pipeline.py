"""The whole pipeline over a small corpus."""

import corpus_pipeline


def test_stages_act_on_what_the_last_one_kept(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        if name != "token ids":
            assert docs.dtypes == first.dtypes
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    assert len(ids[0]) > 0.7 * first.count() and len(ids[1]) < len(ids[0])
    assert docs.where("n_tokens > 0").count() > 0
