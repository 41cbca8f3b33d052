from __future__ import annotations

import random

from shopmarts.llm import passages
from tests.llm.brute import WORD
from tests.llm.conftest import documents, table


def repeated_words(texts, run):
    """For each text, the words that lie in a run that an earlier place holds, counting runs of ``run`` words."""
    seen, out = set(), []
    for text in texts:
        w = WORD.findall(text or "")
        marked = set()
        for i in range(len(w) - run + 1):
            key = tuple(w[i : i + run])
            if key in seen:
                marked.update(range(i, i + run))
            seen.add(key)
        out.append(marked)
    return out


def reported(rows):
    out = {}
    for r in rows:
        out.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.n_words))
    return out


def check(spark, texts, ids=None):
    found = reported(passages.repeated_passages(documents(spark, texts, ids)).collect())
    repeated = repeated_words(texts, 50)
    for i, doc_id in enumerate(ids or range(len(texts))):
        assert found.get(doc_id, set()) == repeated[i], doc_id
    return found


def made_up(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_planted_passages_of_any_place_and_length(spark):
    rng, texts = random.Random(1), []
    shared = [made_up(rng, n) for n in (49, 50, 51, 75, 400)]
    for i in range(60):
        text = made_up(rng, rng.randrange(0, 300))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    assert len(check(spark, texts)) > 20


def test_frequent_passage(spark):
    rng = random.Random(2)
    shared = made_up(rng, 60)
    texts = [" ".join(made_up(rng, 30) + shared + made_up(rng, 30)) for _ in range(40)]
    found = check(spark, texts)
    assert found == {i: set(range(30, 90)) for i in range(1, 40)}


def test_shorter_copy_between_true_copies(spark):
    rng = random.Random(5)
    shared = [made_up(rng, 50) for _ in range(10)]
    middles = [*shared, *(s[1:49] for s in shared), *shared]
    texts = [" ".join(made_up(rng, 30) + middle + made_up(rng, 30)) for middle in middles]
    assert check(spark, texts) == {i: set(range(30, 80)) for i in range(20, 30)}


def test_short_repeats_that_touch_stay(spark):
    rng = random.Random(6)
    pairs = [(made_up(rng, n), made_up(rng, n)) for n in (30, 40, 49) for _ in range(5)]
    parts = [part for one, other in pairs for part in (one, other, one + other)]
    texts = [" ".join(made_up(rng, 40) + part + made_up(rng, 40)) for part in parts]
    docs = documents(spark, texts)
    assert check(spark, texts) == {}
    assert {r.text for r in passages.cut_passages(docs, passages.repeated_passages(docs)).collect()} == set(texts)


def test_odd_rows(spark):
    rng = random.Random(3)
    long = " ".join(made_up(rng, 30_000))
    texts = [None, "", " \n", "short text", long, long, "a " * 200, "b c " * 100]
    found = check(spark, texts)
    assert found[5] == set(range(30_000)) and set(found) == {5, 6, 7}
    assert passages.repeated_passages(documents(spark, [long, long], [1, 1])).count() == 0
    assert passages.repeated_passages(documents(spark, [long, long], [1, None])).first().doc_id == 1
    assert passages.repeated_passages(documents(spark, [])).count() == 0


def test_cutting_leaves_the_rest_as_it_was(spark):
    rng = random.Random(4)
    shared = " ".join(made_up(rng, 80))
    texts = [f"first é\n {shared}\nend. ", f" \n second  {shared}", shared, None, "", f"漢 {shared} x {shared}\n\n y"]
    docs = documents(spark, texts)
    cut = passages.cut_passages(docs, passages.repeated_passages(docs))
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 1: " \n second  ", 3: None, 4: "", 5: "漢 x y"}


def test_whole_table(spark, small):
    rows = table(spark, small, "documents").select("doc_id", "text").orderBy("doc_id").collect()
    check(spark, [r.text for r in rows], [r.doc_id for r in rows])


def test_columns_with_clashing_names_stay(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [passage, f"new {passage} end"]).selectExpr("*", "doc_id + 5 as _cuts", "doc_id + 6 as _row_key", "doc_id + 7 as _key")
    rows = passages.cut_passages(docs, passages.repeated_passages(docs)).orderBy("doc_id").collect()
    assert [(r.text, r._cuts, r._row_key, r._key) for r in rows] == [(passage, 5, 6, 7), ("new end", 6, 7, 8)]
