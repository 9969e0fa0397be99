"""The whole way from documents to sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_clean_documents_come_out_whole(spark, data_dir, scratch):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("lang = 'en' and n_chars between 900 and 3000").orderBy("doc_id").limit(40).collect()
    # The last two texts also get one new id, made up for the test, and the first three an exact copy each.
    copies = [(r.doc_id + 10**6, r.text, r.lang, r.source, r.n_chars) for r in good[:3]] + [(-1, r.text, r.lang, r.source, r.n_chars) for r in good[-2:]]
    docs.select("doc_id", "text", "lang", "source", "n_chars").union(spark.createDataFrame(copies, docs.select("doc_id", "text", "lang", "source", "n_chars").schema)).write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch)
    whole = out.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("tokens"), F.count_if(F.col("start") == 0).alias("texts")).collect()
    assert all(r.tokens == r.doc_tokens * r.texts for r in whole)
    found = [r.doc_id for r in whole for _ in range(r.texts)]
    assert found.count(-1) == 2 and not {r.doc_id for r in good[-2:]} & set(found)
    assert not {r.doc_id + 10**6 for r in good[:3]} & set(found)
    assert len(set(found)) > 0.6 * docs.count()
