from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shopmarts.llm import near_dedup, quality
from tests.llm.conftest import documents, table


def test_stages(spark, small):
    docs = table(spark, small, "documents").withColumn("mix", F.lit("a column of the user's"))
    odd = documents(spark, [None, "", "one", "a b " * 40], [None, None, 7, 7]).withColumn("mix", F.lit(None).cast("string"))
    docs, kept = docs.unionByName(odd).coalesce(2), []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small).cache()
        kept.append(out.count())
        if name != "packing":
            assert out.columns == docs.columns
            docs = out
    assert docs.count() > kept[2] > 0.5 * kept[0] and kept[1] < kept[0]


def test_near_copies_leave_one(spark):
    text = " ".join(map(str, range(60)))
    docs = documents(spark, [text, text, text, text + " x", "", "", "other words"], [5, 5, 9, 3, 1, 2, 5])
    assert sorted((r.doc_id, r.text[-3:]) for r in near_dedup.drop_near_duplicates(docs).collect()) == [(1, ""), (2, ""), (3, "9 x"), (5, "rds")]


def test_empty_table(spark, small):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small)
        assert out.count() == 0
        docs = out if out.columns == docs.columns else docs


def test_good_documents_stay(spark, small):
    labels = table(spark, small, "labels").filter("quality = 1")
    docs = quality.ledger(table(spark, small, "documents"), into="q").filter("q.n_words >= 50").join(labels, "doc_id", "left_semi").drop("q")
    assert corpus_pipeline.keep_good(spark, docs, small).count() >= 0.98 * docs.count()
