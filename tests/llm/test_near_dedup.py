from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from shopmarts.llm import near_dedup
from shopmarts.llm.text import slices
from tests.llm.brute import near_groups, shingles
from tests.llm.conftest import documents, table


def groups(docs, percent):
    return {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, percent).collect()}


def test_whole_table(spark, small):
    docs = table(spark, small, "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert groups(docs, 85) == near_groups(rows, 85)
    assert {r.doc_id: r.n_shingles for r in near_dedup.near_duplicates(docs).collect()} == {i: len(shingles(t)) for i, t in rows}


def test_chains_of_edits_and_copies(spark):
    rng, texts = random.Random(5), []
    for _ in range(4):
        text = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for _ in range(40):  # each text is like the last, less and less like the first
            text = text.copy()
            text[rng.randrange(200)] = f"w{rng.randrange(10**6)}"
            texts += [" ".join(text)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    assert groups(documents(spark, texts), 85) == near_groups(list(enumerate(texts)), 85)


def test_odd_rows(spark):
    texts = [None, "", " \n", None, "One two", "one TWO", "one two three", "one two three four five", "x" * 10_000, "ONE two three four five"]
    assert groups(documents(spark, texts), 85) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 7}
    rows = near_dedup.near_duplicates(documents(spark, ["a b", "a b", "a b"], [None, 3, 3])).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in rows) == [("3", 3, True), ("3", 3, True), ("None", 3, False)]
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_pairs_that_hubs_miss_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    texts = ["a b c d e f g h"] * 7 + ["other words in here now"]
    signed = near_dedup.signatures(*near_dedup.shingle_sets(pa.array(texts)))
    rows = [(1, bytes([i]), i, bytes([i]), 4, s.tobytes(), t) for i, (s, t) in enumerate(zip(signed, texts))]
    members = spark.createDataFrame(rows, "band long, node binary, home long, root binary, n_shingles long, signature binary, text string")
    blocks = near_dedup.rest_blocks(members.drop("text"), 80)
    assert {(r.i, r.j) for r in blocks.collect()} == {(i, j) for j in range(7) for i in range(j)}
    links = near_dedup.block_links(blocks, members.drop("band", "n_shingles"), 80)
    assert {(r.a[0], r.b[0]) for r in links.collect()} | {(r.b[0], r.a[0]) for r in links.collect()} >= {(i, j) for j in range(7) for i in range(j)}


def test_many_edits_of_one_text_that_are_hardly_alike(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    rng = random.Random(3)
    first, texts = [f"w{i}" for i in range(150)], []
    for _ in range(150):
        text = first.copy()
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 4])):
            text[at] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    assert groups(documents(spark, texts), 85) == near_groups(list(enumerate(texts)), 85)


def test_matches_estimate_similarity():
    rng = np.random.default_rng(2)
    errors = []
    for share in np.linspace(0.1, 0.95, 60):
        pool = rng.integers(0, 1 << 48, 2000, dtype=np.uint64)
        a = np.unique(pool[:1000])
        b = np.unique(np.concatenate([pool[: int(1000 * share)], pool[1000 : 2000 - int(1000 * share)]]))
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        x, y = (near_dedup.signatures(s, np.array([0, len(s)])) for s in (a, b))
        errors.append((x == y).mean() - true)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_similar_pairs_survive_every_look():
    least = near_dedup.least_matches(0.85)
    rng = np.random.default_rng(1)
    matches = np.cumsum(rng.random((20_000, near_dedup.HASHES)) < 0.85, 1)[:, near_dedup.BATCH - 1 :: near_dedup.BATCH]
    assert (matches >= least).all(1).mean() > 0.999
    unlike = np.cumsum(rng.random((2000, near_dedup.HASHES)) < 0.4, 1)[:, near_dedup.BATCH - 1 :: near_dedup.BATCH]
    assert (unlike >= least).all(1).mean() < 0.01


def test_many_short_texts_in_one_batch():
    batch = pa.record_batch([pa.array(["w"] * (1 << 16) + ["a b"])], names=["text"])
    for part in slices(batch, "text"):
        sets, first = near_dedup.shingle_sets(part.column(0))
        assert len(sets) == part.num_rows and (np.diff(first) == 1).all()


def test_columns_with_clashing_names_stay_when_copies_go(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, None], [1, 2, None, None]).selectExpr("*", "7 as _row_key", "8 as _key")
    rows = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r._row_key, r._key) for r in rows) == [(0, 7, 8), (1, 7, 8)]
