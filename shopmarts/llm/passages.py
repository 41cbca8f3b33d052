"""Passages that repeat across documents, found from a sparse set of suffixes over words.

Only suffixes that begin at minimisers are kept: the word run with the least
hash among WINDOW neighbours.  The choice depends on the words alone, so two
copies of a passage keep the same suffixes.  Every window of as many words as a
passage must have holds the first words of one kept suffix, so only windows
around suffixes whose first words occur again are compared, each with all
earlier ones.  A match counts against the later document, so the first copy of
every passage stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopmarts.llm.columns import unused_prefix
from shopmarts.llm.storage import stored
from shopmarts.llm.text import Words, mix, slices, texts, windows, words

#: Neighbours among which one suffix is kept, and words whose hash decides.
WINDOW, GRAM = 25, 5


def minimisers(w: Words) -> np.ndarray:
    """For each word, where the run of GRAM words with the least hash begins, among the WINDOW runs from that word on.

    Holds for words whose WINDOW runs all lie in one text.
    """
    gram, at = windows(w, GRAM)
    places = max(1, int(len(w.hash)).bit_length())
    least = np.full(len(w.hash), np.iinfo(np.uint64).max)
    least[at] = (gram >> np.uint64(places) << np.uint64(places)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= WINDOW:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    rest = WINDOW - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return (least & np.uint64((1 << places) - 1)).astype(np.int64)


def blocks(w: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of ``min_words`` words that hold the same kept suffix.

    Returns the first word of each block, its number of windows, a hash of the
    suffix's first words, which all its windows hold, and a hash of all its words.
    """
    window, at = windows(w, min_words)
    if not len(at):
        return at, at, window, window
    suffix = minimisers(w)[at]
    first = np.flatnonzero(np.concatenate([[True], suffix[1:] != suffix[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    n = last - first + 1
    key, where = windows(w, min_words - WINDOW + 1)
    content = mix(window[first] + mix(window[last] + n.astype(np.uint64)))
    return at[first], n, key[np.searchsorted(where, suffix[first])], content


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")


def _repeated_keys(rows: DataFrame, name: str) -> DataFrame:
    return stored(rows.groupBy("key").count().filter("count > 1").select("key"), name)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that occur earlier, in another document or the same.

    Returns ``doc_id``, ``row_key`` (a hash of id and text), ``start`` (words
    before the passage), ``n_words``, and ``match_id``, a document that holds
    its first ``min_words`` words earlier; documents are in order of id.  A word
    is reported if and only if it lies in a run of ``min_words`` words that
    occurs earlier; such runs are joined where they overlap or touch.

    Words are compared as written, white space doesn't count.  Null, empty and
    short texts have no passages; rows with equal id and text are one document;
    null ids come first; an empty table gives no rows.
    """
    keyed = _keyed(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(texts(part.column("text")))
                at, n, key, content = blocks(w, min_words)
                doc = w.doc[at]
                ids = [part.column(c).take(pa.array(doc)) for c in ("doc_id", "row_key")]
                columns = [*ids, pa.array((at - w.first[doc]).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(content.view(np.int64))]
                yield pa.record_batch(columns, names=["doc_id", "row_key", "at", "n", "key", "content"])

    place = F.struct("doc_id", "row_key", "at")
    kept = stored(keyed.mapInArrow(keep, "doc_id long, row_key long, at int, n int, key long, content long"), "suffixes")
    shared = stored(kept.join(_repeated_keys(kept, "repeated_suffixes"), "key"), "shared_suffixes")
    # A block that occurs earlier as a whole repeats in all its windows.
    firsts = stored(shared.groupBy("key", "content").agg(F.min(place).alias("first"), F.max("n").alias("n")), "first_blocks")
    copies = shared.join(firsts.drop("n"), ["key", "content"]).filter(place != F.col("first"))
    whole = copies.select("doc_id", "row_key", "at", (F.col("at") + F.col("n") + (min_words - 1)).alias("end"), "first")
    # Of the others, those with the same suffix as another block may share single windows with it.
    unlike = firsts.join(_repeated_keys(firsts, "unlike_blocks"), "key").select("first.row_key", "first.at", "n")
    places = unlike.groupBy("row_key").agg(F.collect_set(F.struct("at", "n")).alias("places"))

    def each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(texts(part.column("text")))
                window, where = windows(w, min_words)
                listed = part.column("places")
                doc = np.repeat(np.arange(part.num_rows), listed.value_lengths().to_numpy())
                flat = listed.flatten()
                n = flat.field("n").to_numpy().astype(np.int64)
                first = np.searchsorted(where, flat.field("at").to_numpy() + w.first[doc])
                i = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                doc = np.repeat(doc, n)
                ids = [part.column(c).take(pa.array(doc)) for c in ("doc_id", "row_key")]
                yield pa.record_batch([*ids, pa.array((where[i] - w.first[doc]).astype(np.int32)), pa.array(window[i].view(np.int64))], names=["doc_id", "row_key", "at", "window"])

    listed = keyed.join(places, "row_key").select("doc_id", "row_key", "text", "places")
    single = stored(listed.mapInArrow(each_window, "doc_id long, row_key long, at int, window long"), "windows")
    earliest = single.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last").drop("last")
    later = single.join(stored(earliest, "repeated_windows"), "window").filter(place != F.col("first"))
    found = whole.union(later.select("doc_id", "row_key", "at", F.col("at") + min_words, "first"))
    matches = found.select("doc_id", "row_key", F.col("at").cast("long").alias("start"), F.col("end").cast("long").alias("end"), F.col("first.doc_id").alias("match_id")).distinct()
    # Join matches that touch.
    by_place = Window.partitionBy("row_key").orderBy("start", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    begins = matches.withColumn("begins", F.when(F.col("start") <= reached, 0).otherwise(1))
    passage = begins.withColumn("passage", F.sum("begins").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    joined = passage.groupBy("row_key", "passage").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("match_id", F.struct("start", "end", "match_id")).alias("match_id")
    )
    return joined.select("doc_id", "row_key", "start", (F.col("end") - F.col("start")).alias("n_words"), "match_id")


@F.arrow_udf(returnType=StringType())
def without(text: pa.Array, passages: pa.Array) -> pa.Array:
    """Texts without the given passages, each with the white space that follows it."""
    out = []
    for part in slices(pa.record_batch([text, passages], names=["text", "passages"]), "text"):
        read = texts(part.column(0))
        w = words(read)
        for i, cuts in enumerate(part.column(1).to_pylist()):
            if not cuts:
                out.append(part.column(0)[i].as_py())
                continue
            at, pieces = read.offsets[i], []
            for cut in cuts:
                first = w.first[i] + cut["start"]
                after = first + cut["n_words"]
                pieces.append(read.data[at : w.start[first]].tobytes())
                at = w.start[after] if after < w.first[i + 1] else read.offsets[i + 1]
            out.append(b"".join([*pieces, read.data[at : read.offsets[i + 1]].tobytes()]).decode())
    return pa.array(out, pa.string())


def cut_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the passages of :func:`repeated_passages` cut from ``text``.

    A document of which no word is left goes; other columns stay as they are.
    """
    p = unused_prefix(docs)
    cuts = found.groupBy("doc_id", "row_key").agg(F.sort_array(F.collect_set(F.struct("start", "n_words"))).alias("cuts"))
    cuts = stored(cuts, "passages").toDF(f"{p}doc_id", f"{p}row_key", f"{p}cuts")
    keyed = docs.withColumn(f"{p}key", F.xxhash64("doc_id", "text"))
    same = (keyed[f"{p}key"] == cuts[f"{p}row_key"]) & keyed["doc_id"].eqNullSafe(cuts[f"{p}doc_id"])
    cut = keyed.join(cuts, same, "left").withColumn("text", without("text", f"{p}cuts"))
    return cut.filter(F.col(f"{p}cuts").isNull() | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).select(*(F.col(f"`{c}`") for c in docs.columns))
