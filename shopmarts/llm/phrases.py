"""Phrases whose words occur together more often than apart, from suffix trees built group by group.

Every word of a text begins a suffix, cut off after a few words.  Suffixes are
grouped by their first words so that each group fits into one task: most
groups are named by one word, and where a word begins more suffixes than a
task should hold, its groups are named by two words or more.  Each group
builds its part of the suffix tree on its own, sorted and cut at the phrase
length, and reads the count of every phrase from the totals of its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.storage import stored
from shopmarts.llm.text import LOWER, Texts, mix, slices, span_hashes, texts, words

#: Words in the longest phrase.
DEPTH = 3
#: Suffixes that one task holds at a time.
GROUP = 250_000
#: Words read before their suffixes are counted and passed on.
BATCH_WORDS = 250_000
#: Bits of the table that tells rare words apart from others; its size does not depend on the corpus.
RARE_BITS = 24

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_BETWEEN = _BREAK | np.isin(np.arange(256), list(b" \t"))
#: Stands for the end of a piece, or for a word too rare to be in any phrase.
END = np.uint64(0)


class Tokens(NamedTuple):
    """Key of each word (a hash of language and word), whether the next word is in the same piece, and where it lies."""

    key: np.ndarray
    goes_on: np.ndarray
    doc: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


def tokens(part: pa.RecordBatch) -> Tokens:
    text = texts(part.column("text"))
    data = LOWER[text.data]
    found = words(Texts(data, text.offsets), _BETWEEN)
    lang = texts(part.column("lang"))
    key = mix(found.hash ^ span_hashes(lang.data, lang.offsets[:-1], lang.offsets[1:])[found.doc] * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    doc = found.doc
    goes_on = np.zeros(len(key), bool)
    goes_on[:-1] = (doc[1:] == doc[:-1]) & (breaks[found.start[1:]] == breaks[found.end[:-1]])
    return Tokens(key, goes_on, doc, data, found.start, found.end)


def _counted(batches: Iterator[pa.RecordBatch], suffixes) -> Iterator[list[np.ndarray]]:
    """Distinct rows of what ``suffixes`` makes of each slice, with their numbers, some hundred thousand words at a time."""
    held, n = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            found = suffixes(part)
            held.append(found)
            n += len(found[0])
            if n >= BATCH_WORDS:
                yield _distinct([np.concatenate(c) for c in zip(*held)])
                held, n = [], 0
    if held:
        yield _distinct([np.concatenate(c) for c in zip(*held)])


def _distinct(columns: list[np.ndarray], count: np.ndarray | None = None) -> list[np.ndarray]:
    """Distinct rows of ``columns`` in ascending order, then how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    count = np.ones(len(order), np.int64) if count is None else count[order]
    return [*(c[first] for c in columns), np.add.reduceat(count, first) if len(first) else count]


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n``, its occurrences, for every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                w = tokens(part)
                _, first, n = np.unique(w.key, return_index=True, return_counts=True)
                size = (w.end - w.start)[first]
                at = np.repeat(w.start[first] - np.cumsum(size) + size, size) + np.arange(size.sum())
                bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                word = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(w.data[at]))
                held.append((part.column("lang").take(pa.array(w.doc[first])), word, w.key[first], n))
                rows += len(first)
                if rows >= BATCH_WORDS:
                    yield merged(held)
                    held, rows = [], 0
        if held:
            yield merged(held)

    def merged(held: list[tuple]) -> pa.RecordBatch:
        lang, word, key, n = zip(*held)
        key, first, same = np.unique(np.concatenate(key), return_index=True, return_inverse=True)
        total = np.bincount(same, np.concatenate(n), len(key)).astype(np.int64)
        texts = [pa.concat_arrays(column).take(pa.array(first)) for column in (lang, word)]
        return pa.record_batch([*texts, pa.array(key.view(np.int64)), pa.array(total)], names=["lang", "word", "key", "n"])

    return docs.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _rare_table(counted: DataFrame, least: int) -> np.ndarray:
    """A table of 2 ** RARE_BITS flags: unset where no word with ``least`` occurrences falls.  Its size is fixed."""
    place = F.shiftrightunsigned("key", 64 - RARE_BITS)
    flag = F.expr("shiftleft(1, cast(place & 7 as int))")
    byte = counted.filter(F.col("n") >= least).withColumn("place", place).groupBy(F.shiftright("place", 3).alias("at")).agg(F.bit_or(flag).alias("bits"))
    # At most 2 ** (RARE_BITS - 3) rows, one per byte of the table.
    table = np.zeros(1 << RARE_BITS - 3, np.uint8)
    rows = byte.toArrow()
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table


def phrase_counts(docs: DataFrame, counted: DataFrame, least: int) -> DataFrame:
    """Keys ``w1``, ``w2``, ``w3`` (0 for none) and count ``a`` of all phrases of 2 to DEPTH words that occur ``least`` times."""
    table = docs.sparkSession.sparkContext.broadcast(_rare_table(counted, least))
    total = counted.agg(F.sum("n")).first()[0] or 0
    groups = total // GROUP + 1

    def prefix_groups(prefixes: DataFrame) -> np.ndarray:
        """Prefixes that begin more suffixes than one task should hold; fewer than ``groups``, as their counts add up to the total."""
        return np.sort(np.array([r[0] for r in prefixes.filter(F.col("n") > GROUP).select("prefix").collect()], np.int64).view(np.uint64))

    def suffixes(part: pa.RecordBatch) -> list[np.ndarray]:
        key, goes_on, *_ = tokens(part)
        low = key >> np.uint64(64 - RARE_BITS)
        known = (table.value[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        out, going = [np.where(known, key, END)], known
        for d in range(1, DEPTH):
            going = going[: len(key) - d] & goes_on[d - 1 : len(key) - 1] & known[d:]
            out.append(np.append(np.where(going, key[d:], END), np.zeros(min(d, len(key)), np.uint64))[: len(key)])
        phrase = out[1] != END
        return [c[phrase] for c in out]

    def prefix(columns: list[np.ndarray], depth: int) -> np.ndarray:
        value = columns[0]
        for c in columns[1:depth]:
            value = mix(value * np.uint64(31) + c)
        return value

    heavy: list[np.ndarray] = []
    level = counted.select(F.col("key").alias("prefix"), "n")
    while len(found := prefix_groups(level)):
        heavy.append(found)
        if len(heavy) == DEPTH - 1:
            break

        def longer(batches: Iterator[pa.RecordBatch], heavy=tuple(heavy)) -> Iterator[pa.RecordBatch]:
            for *columns, n in _counted(batches, suffixes):
                # A run of words is as rare as its rarest word, so only frequent words can go on.
                inside = np.isin(prefix(columns, len(heavy)), heavy[-1]) & np.isin(columns[len(heavy)], heavy[0])
                value, n = _distinct([prefix(columns, len(heavy) + 1)[inside]], n[inside])
                yield pa.record_batch([pa.array(value.view(np.int64)), pa.array(n)], names=["prefix", "n"])

        level = docs.mapInArrow(longer, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *columns, n in _counted(batches, suffixes):
            named = prefix(columns, 1)
            for depth, known in enumerate(heavy, 1):
                named = np.where(np.isin(prefix(columns, depth), known), prefix(columns, depth + 1), named)
            group = mix(named) % np.uint64(groups)
            yield pa.record_batch([pa.array(c.view(np.int64)) for c in (group, *columns, n)], names=["group", *NAMES, "n"])

    def subtree(table: pa.Table) -> pa.Table:
        *columns, n = _distinct([table[c].to_numpy().view(np.uint64) for c in NAMES], table["n"].to_numpy())
        rows = []
        for depth in range(2, DEPTH + 1):
            # The leaves below a node are neighbours; those that end earlier have no node at this depth.
            deep = columns[depth - 1] != END
            *node, a = _distinct([c[deep] for c in columns[:depth]], n[deep])
            rows.append([*node, *[np.zeros(len(a), np.uint64)] * (DEPTH - depth), a])
        columns = [np.concatenate(c) for c in zip(*rows)]
        kept = columns[-1] >= least
        # The leaves of these nodes lie in several groups; they are added up afterwards.
        for depth in range(2, len(heavy) + 1):
            kept |= (columns[depth] == END) & np.isin(prefix(columns, depth), heavy[depth - 1])
        return pa.table([pa.array(c[kept].view(np.int64)) for c in columns], names=[*NAMES, "a"])

    placed = docs.mapInArrow(place, ", ".join(f"{c} long" for c in ("group", *NAMES, "n")))
    nodes = placed.groupBy("group").applyInArrow(subtree, ", ".join(f"{c} long" for c in (*NAMES, "a")))
    return nodes.groupBy(*NAMES).agg(F.sum("a").alias("a")).filter(F.col("a") >= least) if len(heavy) > 1 else nodes


NAMES = tuple(f"w{i + 1}" for i in range(DEPTH))
WIDE = "decimal(15,0)"


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language (``lang``, ``text``) by how much more often their parts meet than they occur.

    A phrase has 2 or 3 words of one piece; pieces end at ``.,;:!?`` and line
    breaks, words at blanks and tabs; A-Z are lower-cased.  For a phrase that
    occurs ``a`` times, at least ``least``, cut into parts that occur ``l``
    and ``r`` times, the score is a million times a * a / (l * r), rounded
    down; the cut with the lowest score counts, the first of equals.  A phrase
    inside a longer one that occurs ``covered`` percent as often is left out.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.  Ties are in order
    of count, then of phrase.  Null and empty texts have no words, repeated
    rows count as often as they occur, an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stored(word_counts(docs), "word_counts")
    found = stored(phrase_counts(docs, counted, least), "phrase_counts")

    # Parts of a phrase of three words are phrases of two, and at least as frequent.
    pairs = found.filter("w3 = 0").select("w1", "w2", F.col("a").alias("n"))
    triples = found.filter("w3 != 0")
    inside = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("part"), "a")
    longest = inside.groupBy("part").agg(F.max("a").alias("longer")).select("part.*", "longer")
    open_pairs = pairs.join(longest, ["w1", "w2"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n")))
    left, right = (pairs.toDF(*names, n) for names, n in ((("w1", "w2"), "left"), (("w2", "w3"), "right")))
    whole = triples.join(left, ["w1", "w2"]).join(right, ["w2", "w3"])
    whole = whole.unionByName(open_pairs.select("w1", "w2", F.lit(0).cast("long").alias("w3"), F.col("n").alias("a")), allowMissingColumns=True)
    word = counted.filter(F.col("n") >= least).select("key", "word", "n", "lang")
    for i in range(1, DEPTH + 1):
        named = word.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else []))
        whole = whole.join(named, f"w{i}", "left" if i == DEPTH else "inner")

    def cut(l: str, r: str):
        square = f"cast(a as {WIDE}) * cast(a as {WIDE}) * cast(1000000 as decimal(7,0))"
        return F.struct(F.expr(f"({square}) div (cast({l} as {WIDE}) * cast({r} as {WIDE}))").alias("score"), F.col(l).alias("l"), F.col(r).alias("r"))

    first, second = cut("n1", "right"), cut("left", "n3")
    best = F.when(F.col("w3") == 0, cut("n1", "n2")).when(second["score"] < first["score"], second).otherwise(first)
    scored = whole.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", best.alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
