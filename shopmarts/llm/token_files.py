"""Token files: ids in a byte-aligned variable-length code, frequent ids shortest.

A file is a run of blocks.  Each block ranks its own ids by frequency and
codes every token as its rank, in 1 to 4 bytes; the lengths stand apart, two
bits a token, so a reader turns control bytes into positions with one table
lookup and never looks at a token to find the next.

Block layout, little-endian: header of five 64-bit integers (documents,
tokens, distinct ids, control bytes, data bytes), document ids (64-bit), one
byte per document that is 1 where the id is null, tokens per document
(32-bit), ids in order of rank (32-bit), control bytes, data bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.storage import new_folder, opened, stored
from shopmarts.llm.tokens import encoder

BLOCK_TOKENS = 1 << 20
#: For each control byte, the bytes of its four tokens.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def encode_block(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    # Ids are below the size of a vocabulary, so counting them needs no sort.
    often = np.bincount(ids)
    distinct = np.flatnonzero(often)
    order = np.argsort(-often[distinct], kind="stable")
    place = np.zeros(len(often), np.uint32)
    place[distinct[order]] = np.arange(len(order), dtype=np.uint32)
    rank = place[ids]
    size = 1 + (rank >= 1 << 8).astype(np.uint8) + (rank >= 1 << 16) + (rank >= 1 << 24)
    at = np.cumsum(size, dtype=np.int64) - size
    data = np.empty(int(size.sum(dtype=np.int64)), np.uint8)
    for byte in range(4):
        long_enough = size > byte
        data[at[long_enough] + byte] = rank[long_enough] >> np.uint32(8 * byte) & np.uint32(255)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = size - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    head = np.array([len(doc_ids), len(ids), len(distinct), len(control), len(data)], "<i8")
    keys = np.array([d or 0 for d in doc_ids], "<i8")
    nulls = np.array([d is None for d in doc_ids], np.uint8)
    parts = (head, keys, nulls, counts.astype("<u4"), distinct[order].astype("<u4"), control.astype(np.uint8), data)
    return b"".join(p.tobytes() for p in parts)


def decode_blocks(file) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, tokens per document and all ids of each block in an open file."""
    while head := file.read(40):
        docs, tokens, distinct, controls, size = np.frombuffer(head, "<i8")
        keys = np.frombuffer(file.read(8 * docs), "<i8")
        nulls = np.frombuffer(file.read(docs), np.uint8)
        counts = np.frombuffer(file.read(4 * docs), "<u4").astype(np.int64)
        by_rank = np.frombuffer(file.read(4 * distinct), "<u4")
        length = LENGTHS[np.frombuffer(file.read(controls), np.uint8)].reshape(-1)[:tokens]
        data = np.frombuffer(file.read(size), np.uint8)
        at = np.cumsum(length, dtype=np.int64) - length
        rank = data[at].astype(np.uint32)
        for byte in range(1, 4):
            more = np.flatnonzero(length > byte)
            rank[more] |= data[at[more] + byte].astype(np.uint32) << np.uint32(8 * byte)
        yield [None if null else int(key) for key, null in zip(keys, nulls)], counts, by_rank[rank]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order, one file per task.

    Returns the list of files, in order: ``place``, ``file``, ``docs``,
    ``tokens``.  A task that runs again writes a new file; only files in the
    list count.  A null or empty text is its end id alone; null ids come
    first; repeated rows are written as often as they occur; an empty table
    gives no file.
    """
    folder = new_folder(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        place = TaskContext.get().partitionId()
        name = f"{folder}/{place:06d}-{uuid.uuid4().hex}.ids"
        file, keys, texts, held, docs_written, tokens_written = None, [], [], 0, 0, 0

        def flush():
            nonlocal file, keys, texts, held, docs_written, tokens_written
            file = file or opened(name, "w")
            counts = np.array([len(t) // 4 for t in texts])
            file.write(encode_block(keys, counts, np.frombuffer(b"".join(texts), "<u4")))
            docs_written, tokens_written = docs_written + len(keys), tokens_written + held
            keys, texts, held = [], [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(doc_id)
                texts.append(encode.ids(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_TOKENS:
                    flush()
        if keys:
            flush()
        if file:
            file.close()
            yield pa.RecordBatch.from_pylist([{"place": place, "file": name, "docs": docs_written, "tokens": tokens_written}])

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    return stored(rows.mapInArrow(write, "place long, file string, docs long, tokens long"), "token_file_list")


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of listed files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    # One row per file, so one task can number them.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with opened(row["file"]) as file:
                    for keys, counts, ids in decode_blocks(file):
                        ends = np.cumsum(counts)
                        raw = ids.astype("<u4").tobytes()
                        pieces = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist())]
                        starts = pa.array(start + ends - counts, pa.int64())
                        yield pa.record_batch([pa.array(keys, pa.int64()), starts, pa.array(pieces, pa.binary())], names=["doc_id", "start", "ids"])
                        start += int(ends[-1])

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
