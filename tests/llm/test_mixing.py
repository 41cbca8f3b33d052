from __future__ import annotations

import math
from collections import Counter

from shopmarts.llm import mixing
from tests.llm.brute import WORD, targets
from tests.llm.conftest import documents, table


def check(docs):
    rows = mixing.mix(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.mix["size"] == len(WORD.findall(r.text or "")) and 0 <= r.mix["taken"] <= 2 * r.mix["size"]
        sizes[r.source] += r.mix["size"]
        taken[r.source] += r.mix["taken"]
    wanted = targets(sizes)
    for r in rows:
        assert r.mix["source_size"] == sizes[r.source] and math.isclose(r.mix["target"], wanted[r.source], rel_tol=1e-9, abs_tol=1e-6)
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= 1
    return rows


def test_whole_table(spark, small):
    docs = table(spark, small, "documents")
    key = lambda rows: sorted((r.doc_id, r.mix["taken"]) for r in rows)
    assert key(check(docs)) == key(check(docs.repartition(3)))


def test_odd_rows(spark):
    texts = ["a b c", "a b c", None, "", "w " * 5000, "x y", "z", "one two three four"]
    sources = ["b", "b", "b", None, "a", None, "empty", "é"]
    check(documents(spark, texts, [1, 1, 2, None, 4, 5, 6, 7], sources))
    check(documents(spark, ["", None], sources=["a", "b"]))
    assert mixing.mix(documents(spark, [])).count() == 0


def test_order_interleaves_sources_and_cuts_the_last_document(spark):
    docs = documents(spark, [f" {i}\n a  b c " for i in range(300)], sources=["a", "b", "c"] * 100)
    mixed = mixing.in_order(mixing.mix(docs, budget=1.0))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sum(len(WORD.findall(r.text)) for r in rows) == 1200
    half = Counter(r.source for r in rows[: len(rows) // 2])
    whole = Counter(r.source for r in rows)
    assert all(abs(2 * half[s] - whole[s]) <= 8 for s in whole)


def test_columns_with_clashing_names_stay(spark):
    names = ("_size", "_turn", "_part", "_queue", "_before", "_state")
    docs = documents(spark, ["a b c", "d e", "f"])
    for n, name in enumerate(names):
        docs = docs.withColumn(name, docs.doc_id * 10 + n)
    mixed = mixing.mix(docs)
    for rows in (mixed.collect(), mixing.in_order(mixed).collect()):
        assert rows and all(r[name] == r.doc_id * 10 + n for r in rows for n, name in enumerate(names))


def test_finish_times(spark):
    mixed = mixing.mix(documents(spark, ["w " * (i + 1) for i in range(50)], sources=["a", "b"] * 25)).collect()
    for source in ("a", "b"):
        turns = sorted((t["time"], t["words"]) for r in mixed if r.source == source for t in r.mix["turns"])
        target, sent = next(r.mix["target"] for r in mixed if r.source == source), 0
        for time, words in turns:
            sent += words
            assert math.isclose(time, sent / target)
        assert abs(turns[-1][0] - 1) <= 1 / target
