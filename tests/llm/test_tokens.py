from __future__ import annotations

import io
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopmarts.llm import packing, token_files
from shopmarts.llm.tokens import Encoder, encoder, tokenizer_path
from tests.llm.conftest import documents, table

ODD = [None, "", " ", "a", "a  b\n\n c \t", "it's\u00a0don't 's", "x\x1cy !\x1c z", "e\u0301 \u0301x", "\u200b a\ufeff", "<|endoftext|> a<|endoftext|>", "word " * 30_000, "漢字 ½²  İI"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_pieces_give_the_ids_of_whole_texts(spark, small, name):
    path = tokenizer_path(name)
    whole, encode = Tokenizer.from_file(path), encoder(path)
    for text in [t or "" for t in ODD] + [r.text or "" for r in table(spark, small, "documents").select("text").collect()]:
        assert encode.ids(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text[:80]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_need_no_whole_encoding(name, monkeypatch):
    text = "Élan fooBar#\nÇa va** ÀÿßÖ\n\nit's (done)|STRAßE <b> x\ty $$ a/b \"Q\" 'tis"  # made up for the test
    encode = Encoder(tokenizer_path(name))
    assert encode.ids(text) == np.array(whole_ids(name, text, 2)[:-1], "<u4").tobytes()
    monkeypatch.setattr(encode, "whole", None)
    plain = "Zyqâ Wuvex bnorq\nGlimp trâvok"
    assert encode.ids(plain) == np.array(whole_ids(name, plain, 2)[:-1], "<u4").tobytes()


def whole_ids(name, text, end):
    return [*Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids, end]


def test_packing_keeps_every_id_once(spark):
    docs = documents(spark, ODD, [*range(len(ODD) - 1), None])
    rows = packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), length=64).collect()
    sequences, parts = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        parts.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 64 or at & (at - 1) == 0
    for doc_id, text in zip([*range(len(ODD) - 1), None], ODD):
        ids = np.frombuffer(b"".join(p for _, p, _ in sorted(parts[doc_id])), "<u4")
        assert ids.tolist() == whole_ids("byte_bpe_50k.json", text, 0) and {n for _, _, n in parts[doc_id]} == {len(ids)}


def test_packing_puts_like_documents_together(spark):
    rng = np.random.default_rng(1)
    topics = [[f"{t}{i}" for i in range(40)] for t in "abcdefgh"]
    texts = [" ".join(rng.choice(topics[i % 8], 200)) for i in range(400)]
    rows = packing.pack(documents(spark, texts), tokenizer_path("byte_bpe_50k.json"), length=256).orderBy("sequence_id", "offset").collect()
    order = [r.doc_id % 8 for r in rows if r.start == 0]
    assert np.mean([a == b for a, b in zip(order, order[1:])]) > 0.5  # by chance it is 1/8


def test_hilbert_curve_visits_every_cell_by_unit_steps(monkeypatch):
    monkeypatch.setattr(packing, "BITS", 3)
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    keys = packing.hilbert_key(cells)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(0) == 1).all()


def test_code_has_all_byte_lengths():
    ids = np.concatenate([np.arange(70_000), np.repeat(np.arange(300), 3)]).astype("<u4")
    block = token_files.encode_block([5, None], np.array([10, len(ids) - 10]), ids)
    (keys, counts, back), = token_files.decode_blocks(io.BytesIO(block * 1))
    assert keys == [5, None] and counts.tolist() == [10, len(ids) - 10] and (back == ids).all()


def test_token_files_round_trip(spark):
    ids = [*range(len(ODD) - 1, 0, -1), None]
    files = token_files.write_token_files(documents(spark, ODD, ids), tokenizer_path("word_bpe_49k.json"), 2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: (i is not None, i))
    start = 0
    for r in rows:
        ids_there = whole_ids("word_bpe_49k.json", ODD[ids.index(r.doc_id)], 2)
        assert r.start == start and zlib.crc32(r.ids) == zlib.crc32(np.array(ids_there, "<u4").tobytes())
        start += len(ids_there)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert packing.pack(docs, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), 2)).count() == 0
