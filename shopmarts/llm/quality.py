"""Quality rules as a ledger of failure bits.

Each text is measured once and every rule judged once; the ledger keeps the
measurements and one bit per failed rule.  A policy is a named set of rules,
so applying another version, or asking what each rule alone removes, reads the
small ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopmarts.llm.text import SPACE, per_text, slices, span_hashes, texts, windows, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")

#: Rule name: condition on the measurements that a bad text meets.  A rule's place is its bit; add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
    "capitals": lambda m: 2 * m.n_capitals > m.n_letters,
}

#: Policy version: the rules it enforces.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(97, 123))


def measure(column: pa.Array) -> list[np.ndarray]:
    """The values of MEASURES for each text."""
    text = texts(column)
    w = words(text)
    data, n = text.data, len(column)
    chars = per_text(~SPACE[data] & ((data & 0xC0) != 0x80), text.offsets)

    # Lines with a word: the line of each word, once.
    breaks = np.flatnonzero(data == 10)
    cuts = np.union1d(breaks + 1, text.offsets)
    line = np.unique(np.searchsorted(cuts, w.start, "right") - 1)
    start, end = cuts[line], np.append(cuts, len(data))[line + 1]
    end = end - ((end > start) & (data[end - 1] == 10)) if len(line) else end
    doc = np.searchsorted(text.offsets, start, "right") - 1
    key = span_hashes(data, start, end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    lines = np.bincount(doc, minlength=n)
    distinct = np.bincount(doc[np.unique(key, return_index=True)[1]], minlength=n)

    run, at = windows(w, 3)
    run = run + w.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, which, count = np.unique(run, return_inverse=True, return_counts=True)
    again = at[count[which] > 1]
    repeated = np.zeros(len(w.hash), bool)
    for i in range(3):
        repeated[again + i] = True
    flags = (_SYMBOL, _LETTER, _CAPITAL)
    symbols, letters, capitals = (per_text(f[data], text.offsets) for f in flags)
    return [np.diff(w.first), chars, symbols, lines, lines - distinct, per_text(repeated, w.first), letters, capitals]


@F.arrow_udf(returnType=StructType([StructField(m, LongType()) for m in MEASURES]))
def measured(text: pa.Array) -> pa.Array:
    parts = [measure(part.column(0)) for part in slices(pa.record_batch([text], names=["text"]), "text")]
    columns = [np.concatenate([np.empty(0, np.int64), *(p[i] for p in parts)]).astype(np.int64) for i in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


def mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejected_by(policy: str, failed: str = "failed") -> Column:
    """Whether a document with these failure bits breaks the policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) != 0


def ledger(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with one more column ``into``: a struct of all measurements and ``failed``, the failure bits.

    A null or empty text measures 0 throughout (and fails ``few_words``).
    Repeated rows are judged alike; a column that is already named ``into``
    is replaced; an empty table stays empty.
    """
    held = f"_{into}_measures"
    m = F.col(held)
    failed = sum(F.when(rule(m), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())).cast("long")
    fields = [m[name].alias(name) for name in MEASURES]
    return docs.withColumn(held, measured(text)).withColumn(into, F.struct(*fields, failed.alias("failed"))).drop(held)


def ablation(failed: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents it fails, and documents that it alone removes.

    ``failed`` has one row per document with the failure bits in ``failed``.
    Documents are first counted per bit pattern, so at most 2 ** rules rows remain.
    """
    enforced = mask(policy)
    patterns = failed.groupBy(F.col("failed").bitwiseAND(F.lit(enforced)).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]))
    return (
        patterns.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("removed_alone"),
        )
    )
