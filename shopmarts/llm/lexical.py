"""Ranked lexical search over all documents with Block-Max MaxScore.

The index is a table with one row per shard of documents.  A shard keeps, for
each term, blocks of postings, and for each block the largest term count and
the shortest document, which bound what a posting in it can score.  A search
keeps the best documents of each query so far.  Terms that cannot lift a
document among them on their own are not essential: only documents that hold
an essential term are looked at, and a block of another term is decoded only
if its bound can still lift one of them.  The best of all tasks are merged at
the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shopmarts.llm.storage import stored
from shopmarts.llm.text import LOWER, Texts, slices, texts, words

#: Text and documents in one shard (a longer text is a shard of its own), and postings in one block.
SHARD_BYTES, SHARD_DOCS, BLOCK = 16 << 20, 1 << 16, 64
#: Queries answered in one pass over the index.
QUERIES = 1000

#: A term is a run of ASCII letters, digits and characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

INDEX = "n_docs long, n_words long, doc_ids binary, lengths binary, terms binary, first_blocks binary, blocks binary, postings binary"
BLOCKS = np.dtype([("doc", "<u4"), ("most", "<u4"), ("shortest", "<u4"), ("at", "<u4"), ("n", "u1"), ("doc_bytes", "u1"), ("tf_bytes", "u1")])
#: Stands for a null document id, so that it comes last among equals.
NO_ID = np.iinfo(np.int64).max


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts in order, lower-cased (A-Z), and the text that each is in."""
    text = texts(column)
    found = words(Texts(LOWER[text.data], text.offsets), _BETWEEN)
    return found.hash, found.doc


# -- index ---------------------------------------------------------------------
def _width(most: np.ndarray) -> np.ndarray:
    return np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))


def _put(out: np.ndarray, at: np.ndarray, values: np.ndarray, width: np.ndarray) -> None:
    for i in range(4):
        wide = width > i
        out[at[wide] + i] = values[wide] >> (8 * i) & 255


def _get(data: np.ndarray, at: np.ndarray, width: np.ndarray) -> np.ndarray:
    out = data[at].astype(np.int64)
    for i in range(1, 4):
        wide = np.flatnonzero(width > i)
        if not len(wide):
            break
        out[wide] |= data[at[wide] + i].astype(np.int64) << (8 * i)
    return out


def shard(ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, doc: np.ndarray) -> tuple:
    """One row of the index, from all term occurrences of its documents (numbered from 0)."""
    names, number = np.unique(term, return_inverse=True)
    pair, tf = np.unique(number.astype(np.int64) << 32 | doc, return_counts=True)
    number, doc = pair >> 32, pair & 0xFFFFFFFF
    # Blocks begin with each term, and after every BLOCK postings of one.
    first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    place = np.arange(len(pair)) - np.repeat(first, np.diff(np.append(first, len(pair))))
    start = np.flatnonzero(place % BLOCK == 0)
    n = np.diff(np.append(start, len(pair)))
    blocks = np.zeros(len(start), BLOCKS)
    blocks["doc"], blocks["n"] = doc[start], n
    blocks["most"], blocks["shortest"] = np.maximum.reduceat(tf, start), np.minimum.reduceat(lengths[doc], start)
    blocks["doc_bytes"] = _width(doc[start + n - 1] - doc[start])
    blocks["tf_bytes"] = _width(blocks["most"])
    # In a block: all documents as distances from its first, then all counts.
    size = n * (blocks["doc_bytes"].astype(np.int64) + blocks["tf_bytes"])
    blocks["at"] = np.cumsum(size) - size
    out, block, inside = np.empty(size.sum(), np.uint8), np.repeat(np.arange(len(start)), n), place % BLOCK
    at, doc_bytes, tf_bytes = blocks["at"].astype(np.int64)[block], blocks["doc_bytes"].astype(np.int64)[block], blocks["tf_bytes"].astype(np.int64)[block]
    _put(out, at + inside * doc_bytes, doc - doc[start][block], doc_bytes)
    _put(out, at + n[block] * doc_bytes + inside * tf_bytes, tf, tf_bytes)
    parts = ids.astype("<i8"), lengths.astype("<u4"), names.astype("<u8"), np.searchsorted(start, first).astype("<u4"), blocks, out
    return len(ids), int(lengths.sum()), *(p.tobytes() for p in parts)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all documents (``doc_id``, ``text``) that hold a term, one row per shard."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n = [], 0, 0

        def row() -> pa.RecordBatch:
            values = shard(*(np.concatenate(column) for column in zip(*held)))
            return pa.record_batch([pa.array([v]) for v in values], names=[c.split()[0] for c in INDEX.split(", ")])

        for batch in batches:
            for part in slices(batch, "text"):
                term, doc = terms(part.column("text"))
                length = np.bincount(doc, minlength=part.num_rows)
                some = np.flatnonzero(length)
                if not len(some):
                    continue
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()[some]
                if held and (size + part.nbytes > SHARD_BYTES or n + len(some) > SHARD_DOCS):
                    yield row()
                    held, size, n = [], 0, 0
                held.append((ids, length[some], term, n + np.searchsorted(some, doc)))
                size, n = size + part.nbytes, n + len(some)
        if held:
            yield row()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, INDEX)


# -- search --------------------------------------------------------------------
class Corpus(NamedTuple):
    """Documents with a term, all their terms with repeats, and the queries' terms with their weights."""

    n_docs: int
    n_words: int
    terms: np.ndarray
    weights: np.ndarray

    def gain(self, weight: int | np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to a document's score; more occurrences and a shorter document never give less."""
        m = 10 + 90 * length.astype(np.int64) * self.n_docs // self.n_words
        tf = tf.astype(np.int64)
        return weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))


def weight(n_docs: int, df: int) -> int:
    return floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))


class Best:
    """The ``k`` best documents of one query so far: highest score first, then the smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score can't get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


class Shard:
    """One row of the index, decoded block by block as a search needs it."""

    def __init__(self, row: dict, corpus: Corpus):
        self.corpus = corpus
        self.ids, self.lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<u4")
        names, first = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["first_blocks"], "<u4")
        self.blocks, self.postings = np.frombuffer(row["blocks"], BLOCKS), np.frombuffer(row["postings"], np.uint8)
        at = np.minimum(np.searchsorted(names, corpus.terms), len(names) - 1)
        here = names[at] == corpus.terms
        self.first = np.where(here, first[at], 0)
        self.last = np.where(here, np.append(first, len(self.blocks))[at + 1], 0)
        # Bounds of all blocks of the queries' terms.
        self.bounds = {}
        for t in np.flatnonzero(here):
            b = self.blocks[self.first[t] : self.last[t]]
            self.bounds[int(t)] = corpus.gain(corpus.weights[t], b["most"], b["shortest"])

    def read(self, term: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a term and what it adds to them, from all its blocks or the chosen ones."""
        b = self.blocks[self.first[term] : self.last[term]]
        b = b if chosen is None else b[chosen]
        n, at = b["n"].astype(np.int64), b["at"].astype(np.int64)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide, tf_wide = (np.repeat(b[c].astype(np.int64), n) for c in ("doc_bytes", "tf_bytes"))
        docs = np.repeat(b["doc"].astype(np.int64), n) + _get(self.postings, np.repeat(at, n) + inside * wide, wide)
        tf = _get(self.postings, np.repeat(at + n * b["doc_bytes"], n) + inside * tf_wide, tf_wide)
        return docs, self.corpus.gain(self.corpus.weights[term], tf, self.lengths[docs])

    def search(self, query: np.ndarray, best: Best) -> None:
        """Take this shard's documents for a query (numbers of its terms) into its best ones."""
        lists = sorted((t for t in query.tolist() if t in self.bounds), key=lambda t: -self.bounds[t].max())
        # What all terms from the i-th on can add together.
        most = np.append(np.cumsum([self.bounds[t].max() for t in reversed(lists)])[::-1], 0).astype(np.int64)
        essential = int(np.count_nonzero(most[:-1] >= best.least))
        if not essential:
            return
        score = np.zeros(len(self.ids), np.int64)
        for t in lists[:essential]:
            docs, gain = self.read(t)
            score[docs] += gain
        docs = np.flatnonzero(score)
        for i, t in enumerate(lists[essential:], essential):
            least = best.least
            if len(docs) >= best.k:
                least = max(least, int(np.partition(score[docs], -best.k)[-best.k]))
            # A block's bound may rule a document out before the block is decoded.
            block = np.searchsorted(self.blocks["doc"][self.first[t] : self.last[t]], docs, "right") - 1
            bound = np.where(block >= 0, self.bounds[t][block], 0)
            hopeful = score[docs] + bound + most[i + 1] >= least
            docs, block = docs[hopeful], block[hopeful]
            found, gain = self.read(t, np.unique(block[block >= 0]))
            score[found] += gain
        docs = docs[score[docs] >= best.least]
        best.add(self.ids[docs], score[docs])


@F.arrow_udf(returnType=ArrayType(LongType()))
def distinct_terms(text: pa.Array) -> pa.Array:
    return pa.array([np.unique(terms(text.slice(i, 1))[0]).view(np.int64).tolist() for i in range(len(text))], pa.list_(pa.int64()))


def _corpus(index: DataFrame, wanted: np.ndarray) -> Corpus:
    """Sizes of the whole corpus and the weights of the wanted terms, from the documents that hold each."""
    sizes = index.agg(F.sum("n_docs"), F.sum("n_words")).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for names, first, blocks in zip(*(batch.column(i) for i in range(3))):
                names, first = np.frombuffer(names.as_py(), "<u8"), np.frombuffer(first.as_py(), "<u4")
                df = np.add.reduceat(np.frombuffer(blocks.as_py(), BLOCKS)["n"].astype(np.int64), first)
                at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
                total += np.where(names[at] == wanted, df[at], 0)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "df"])

    found = index.select("terms", "first_blocks", "blocks").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = dict(map(tuple, found.collect()))
    n_docs, n_words = sizes[0] or 0, sizes[1] or 0
    return Corpus(n_docs, n_words, wanted, np.array([weight(n_docs, df.get(t, 0)) for t in range(len(wanted))], np.int64))


def search_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for each query (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  A term
    counts once per query.  Documents with equal scores are in order of id,
    null ids last; only scores above 0 are returned, so a null or empty query
    has no rows, and neither has any query on an empty index.  Repeated
    queries are answered each on its own.

    Queries are answered in blocks of QUERIES, so what a task holds does not
    grow with their number.
    """
    spark, out = index.sparkSession, None
    asked = queries.select("item_id", distinct_terms("text").alias("terms")).toLocalIterator()
    while block := list(islice(asked, QUERIES)):
        sets = [np.array(row.terms, np.int64).view(np.uint64) for row in block]
        wanted = np.unique(np.concatenate(sets))
        corpus, numbers = _corpus(index, wanted), [np.searchsorted(wanted, s) for s in sets]

        def search(batches: Iterator[pa.RecordBatch], corpus=corpus, numbers=numbers) -> Iterator[pa.RecordBatch]:
            best = [Best(k) for _ in numbers]
            for batch in batches:
                for i in range(batch.num_rows):
                    part = Shard({c: batch.column(c)[i].as_buffer() for c in batch.schema.names}, corpus)
                    for query, found in zip(numbers, best):
                        part.search(query, found)
            at = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
            ids, scores = (np.concatenate([getattr(b, c) for b in best]) for c in ("ids", "scores"))
            yield pa.record_batch([pa.array(at), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

        binaries = [c.split()[0] for c in INDEX.split(", ") if c.endswith("binary")]
        found = index.select(*binaries).mapInArrow(search, "query long, doc_id long, score long")
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        answers = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = answers if out is None else out.union(answers)
    if out is None:
        return queries.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return out


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Index all documents (``doc_id``, ``text``), then :func:`search_index` with all queries."""
    return search_index(stored(build_index(docs), "lexical_index"), queries, k)
