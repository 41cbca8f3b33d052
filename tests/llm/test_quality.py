from __future__ import annotations

from pyspark.sql import functions as F

from shopmarts.llm import quality, queries
from tests.llm.brute import quality as plain
from tests.llm.conftest import documents, table

ODD = [None, "", " \n\t", "one", "a b c a b c", "x\nx\n\nx y\n x", "é ü — 漢字\x0bq\x0cw", "# * | <>", "WORD " * 90, "z" * 70_000, "tail\n", "a\r\nb\r\na\r\n"]


def check(rows, texts):
    for r in rows:
        got = (r.quality.n_words, r.quality.word_chars, r.quality.n_symbols, r.quality.n_dup_lines, r.quality.n_repeat_words)
        assert got == plain(texts[r.doc_id]), (r.doc_id, texts[r.doc_id])


def test_measures_of_odd_texts(spark):
    rows = quality.ledger(documents(spark, ODD).coalesce(1)).collect()
    assert len(rows) == len(ODD)
    check(rows, ODD)


def test_measures_of_whole_table(spark, small):
    docs = table(spark, small, "documents")
    check(quality.ledger(docs).collect(), {r.doc_id: r.text for r in docs.collect()})


def test_clean_documents_are_kept_and_junk_goes(spark, small):
    judged = queries.judge_quality(spark, small).join(table(spark, small, "labels"), "doc_id").filter("n_words >= 50").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.98
    assert judged[judged.quality == 0].kept.mean() < 0.6


def test_policies_and_ablation_read_only_the_bits(spark):
    few, symbols = 1, 4
    bits = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (symbols,)], "failed long")
    assert bits.filter(quality.rejected_by("base")).count() == 2
    assert bits.filter(quality.rejected_by("v1")).count() == 4
    found = {r["rule"]: (r.failed, r.removed_alone) for r in quality.ablation(bits, "v1").collect()}
    assert found["few_words"] == (2, 1) and found["symbols"] == (3, 2) and found["capitals"] == (0, 0)


def test_empty_table_and_clashing_column(spark):
    docs = documents(spark, ["a b"]).withColumn("quality", F.lit("old")).withColumn("n_words", F.lit("mine"))
    row = quality.ledger(docs).first()
    assert row.quality.n_words == 2 and row.n_words == "mine"
    assert quality.ledger(documents(spark, [])).count() == 0
