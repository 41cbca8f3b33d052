from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopmarts.llm import token_counts
from shopmarts.llm.tokens import tokenizer_path
from tests.llm.conftest import documents, table

ODD = [None, "", " ", "a", "a  b\n\n c \t", "it's don't 's 'tis ''s 're're", "x\x1cy !\x1c z", "é ́x", "​ a﻿", "<|endoftext|> a<|endoftext|>", "<|endof", "text|>", "漢字 ½²  İI" * 50, "a" * 5000, " " * 777 + "x", "'s's't I'll'LL 'v 're'", "\n's  's 　's　 b", "=-" * 999, "\U0001f600\U0001f600 ok", "ab" * 3000 + " c"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark, small, library):
    docs = table(spark, small, "documents").select("doc_id", "text").union(spark.createDataFrame(list(enumerate(ODD, 10**6)), "doc_id long, text string"))
    rows = token_counts.with_token_counts(docs, tokenizer_path("byte_bpe_50k.json"), 100).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n = library(r.text)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 100, len((r.text or "").encode())), repr(r.text)[:80]


def test_random_bytes_and_full_tables(library, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    monkeypatch.setattr(token_counts, "CHUNK", 5)
    rng, compiled = np.random.default_rng(3), token_counts.Transducer(tokenizer_path("byte_bpe_50k.json"))
    alphabet = list("aeinrst  '\n.1é漢 \U0001f600")
    for _ in range(20):
        made_up = ["".join(rng.choice(alphabet, rng.integers(0, 80))) for _ in range(20)]
        assert compiled.tokens(pa.array(made_up)).tolist() == [library(t) for t in made_up]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.Transducer(tokenizer_path("word_bpe_49k.json"))


def test_empty_table_and_columns_of_the_same_name(spark):
    docs = documents(spark, ["some words"]).withColumnRenamed("n_chars", "n_tokens")
    assert token_counts.with_token_counts(docs, tokenizer_path("byte_bpe_50k.json"), 1).first().n_tokens == 2
    assert token_counts.with_token_counts(documents(spark, []), tokenizer_path("byte_bpe_50k.json"), 1).count() == 0
