from __future__ import annotations

import numpy as np
import pytest

from shopmarts.llm import phrases
from tests.llm import brute
from tests.llm.conftest import documents, table

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def found(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


# With small groups, words and then pairs begin more suffixes than a group may hold.
@pytest.mark.parametrize("group", [phrases.GROUP, 400, 30])
def test_phrases_equal_counting_every_run_of_words(spark, small, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP", group)
    docs = table(spark, small, "documents")
    expected = brute.collocations([(r.lang, r.text) for r in docs.collect()], 10, 50, 300)
    assert found(phrases.collocations(docs, top=300)) == sorted(expected) and len(expected) > 100


def test_ties_pieces_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("ABcde"), 30)) + rng.choice([". ", "\n", "\t", "; x"]) + "É b" for _ in range(40)] + [None, "", " ", "...", "one"]
    docs = documents(spark, texts).withColumn("w1", phrases.F.lit(1)).withColumn("lang", phrases.F.expr("if(doc_id % 3 = 0, null, 'fr')"))
    expected = brute.collocations([(r.lang, r.text) for r in docs.collect()], 3, 50, 100)
    assert found(phrases.collocations(docs, least=3, top=100)) == sorted(expected)
    assert phrases.collocations(documents(spark, [])).count() == 0
