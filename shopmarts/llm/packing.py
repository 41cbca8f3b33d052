"""Pack documents into fixed-length token sequences, similar documents next to each other.

Each text becomes a hashed bag of words, projected to a few dimensions; its
position along a Hilbert curve through that space is its sort key.  Spark
range-sorts the documents by that key, and each task cuts the token stream of
its range into full sequences.  Neighbours on the curve share vocabulary, so
sequences hold related documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopmarts.llm.text import per_text, slices, texts, words
from shopmarts.llm.tokens import encoder

DIMENSIONS = 4
BITS = 12
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def project(column: pa.Array) -> np.ndarray:
    """Grid cell of each text: one row per dimension, values below 2 ** BITS.

    Every word hash gives a pseudo-random step in each dimension; a text's sum
    of steps, scaled by the root of its length, is spread evenly over the grid.
    A text without words lies in the middle.
    """
    w = words(texts(column))
    n = np.diff(w.first)
    cells = np.empty((DIMENSIONS, len(column)), np.int64)
    for d in range(DIMENSIONS):
        step = ((w.hash >> np.uint64(16 * d)) & np.uint64(0xFFFF)).astype(np.int64) - 0x8000
        z = per_text(step, w.first) / (np.sqrt(np.maximum(n, 1)) * 0x8000 / np.sqrt(3))
        cells[d] = np.minimum((1 << BITS) / (1 + np.exp(-1.702 * z)), (1 << BITS) - 1)
    return cells


def hilbert_key(cells: np.ndarray) -> np.ndarray:
    """Position along the Hilbert curve of each grid cell (one column per cell)."""
    x = cells.copy()
    q = 1 << (BITS - 1)
    while q > 1:
        for d in range(len(x)):
            high = (x[d] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[d]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[d] ^= swap
        q >>= 1
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    turn, q = np.zeros_like(x[0]), 1 << (BITS - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


@F.arrow_udf(returnType=LongType())
def curve_key(text: pa.Array) -> pa.Array:
    batch = pa.record_batch([text], names=["text"])
    keys = [hilbert_key(project(part.column(0))) for part in slices(batch, "text")]
    return pa.array(np.concatenate([np.empty(0, np.int64), *keys]), pa.int64())


def cut(stream: Iterator[tuple[int | None, bytes]], length: int, first_id: int) -> Iterator[list[tuple]]:
    """Cut documents' ids into sequences of exactly ``length``; the rest of the stream into powers of two."""
    sequence, fill, open_pieces = first_id, 0, []
    for doc_id, ids in stream:
        n, start = len(ids) // 4, 0
        while start < n:
            take = min(n - start, length - fill)
            open_pieces.append((doc_id, start, take, n, sequence, fill, ids[4 * start : 4 * (start + take)]))
            start, fill = start + take, fill + take
            if fill == length:
                yield open_pieces
                sequence, fill, open_pieces = sequence + 1, 0, []
    size, at, out = (1 << fill.bit_length()) >> 1, 0, []
    for doc_id, start, left, n, _, _, ids in open_pieces:
        done = 0
        while done < left:
            take = min(left - done, size - at)
            out.append((doc_id, start + done, take, n, sequence, at, ids[4 * done : 4 * (done + take)]))
            done, at = done + take, at + take
            if at == size:
                fill, at, sequence = fill - size, 0, sequence + 1
                size = (1 << fill.bit_length()) >> 1
    yield out


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: its first token (``start``), its
    ``length``, the document's tokens with the end id (``doc_tokens``), the
    sequence and ``offset`` it lies at, and its ``ids`` as little-endian
    unsigned 32-bit integers.  Every token lies in exactly one piece.  All
    sequences are full, except that the few left-over tokens of each task make
    sequences whose lengths are powers of two.

    A null or empty text is one end id; repeated rows are packed as often as
    they occur; null ids are kept; other columns are ignored; an empty table
    gives no rows.
    """
    names = [f.name for f in PIECES_SCHEMA]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()

        def stream():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield doc_id, encode.ids(text.as_py() or "") + end

        rows: list[tuple] = []
        for pieces in cut(stream(), length, TaskContext.get().partitionId() << 36):
            rows += pieces
            if len(rows) >= 4096:
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), PIECES_SCHEMA)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), PIECES_SCHEMA)], names=names)

    # Copies share a key; the id, and for repeated ids the row's place, let Spark split them over ranges.
    keyed = docs.select("doc_id", "text", curve_key("text").alias("key"), F.monotonically_increasing_id().alias("place"))
    order = ["key", "doc_id", "place"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(packed, PIECES)


PIECES_SCHEMA = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PIECES.split(", ")])
