from __future__ import annotations

import numpy as np
import pytest

from shopmarts.llm import lexical
from tests.llm import brute
from tests.llm.conftest import documents, table

QUERY = "item_id long, text string"


def answers(df):
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in df.collect())


@pytest.mark.parametrize("shard_docs", [1 << 16, 7])
def test_search_equals_scoring_every_document(spark, small, monkeypatch, shard_docs):
    monkeypatch.setattr(lexical, "SHARD_DOCS", shard_docs)
    docs, queries = table(spark, small, "documents"), table(spark, small, "benchmark").limit(30)
    expected = brute.ranked([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in queries.select("item_id", "text").collect()], 10)
    assert answers(lexical.rank_documents(docs, queries)) == sorted(expected)


def test_blocks_of_common_words(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK", 4)
    monkeypatch.setattr(lexical, "QUERIES", 5)
    rng = np.random.default_rng(2)
    vocabulary, share = [f"w{i}" for i in range(60)], 1 / np.arange(1, 61)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 60), p=share / share.sum())) for _ in range(400)] + ["w1 " * 70_000]
    queries = [(i, " ".join(rng.choice(vocabulary, 8))) for i in range(12)]
    found = lexical.rank_documents(documents(spark, texts).coalesce(2), spark.createDataFrame(queries, QUERY), 5)
    assert answers(found) == sorted(brute.ranked(list(enumerate(texts)), queries, 5))


def test_hopeless_blocks_are_not_decoded(monkeypatch):
    # A rare word decides; only few blocks of the common one can matter.
    n = 6400
    term = np.concatenate([np.full(n, 1), np.full(20, 2)]).astype(np.uint64)
    doc = np.concatenate([np.arange(n), np.arange(20)])
    lengths = np.bincount(doc) + 50
    row = dict(zip([c.split()[0] for c in lexical.INDEX.split(", ")], lexical.shard(np.arange(n), lengths, term, doc)))
    weights = np.array([lexical.weight(n, n), lexical.weight(n, 20)])
    part = lexical.Shard(row, lexical.Corpus(n, int(lengths.sum()), np.array([1, 2], np.uint64), weights))
    read, decoded = part.read, []
    monkeypatch.setattr(part, "read", lambda t, chosen=None: decoded.append((t, None if chosen is None else len(chosen))) or read(t, chosen))
    best = lexical.Best(3)
    part.search(np.array([0, 1]), best)
    part.search(np.array([0, 1]), best)
    assert decoded[-2:] == [(1, None), (0, 1)] and len(part.blocks) == 101


def test_odd_rows(spark):
    docs = documents(spark, ["Cat", "cat", None, "", "...", "dog é1", "cat"], [5, 5, 6, 7, 8, 9, None])
    queries = spark.createDataFrame([(1, "CAT cat"), (1, "cat"), (2, None), (None, "é1"), (3, "bird")], QUERY)
    found = sorted(((r.item_id, r["rank"], r.doc_id) for r in lexical.rank_documents(docs, queries).collect()), key=str)
    assert found == sorted([*[(1, 1, 5), (1, 2, 5), (1, 3, None)] * 2, (None, 1, 9)], key=str)
    assert lexical.rank_documents(documents(spark, []), queries).count() == 0
    assert lexical.rank_documents(docs, queries.limit(0)).count() == 0
