"""Filter pages by url: rules for hosts and paths first, then a weighted vocabulary.

The vocabulary has strict terms, one of which rejects a url, and soft terms,
of which several different ones do.  It is a table or file of the caller's; a small one
in four languages lies beside this module.  One Aho-Corasick pass finds all
terms; a term counts only where no letter or digit touches it.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.columns import unused_prefix

TERMS_FILE = Path(__file__).with_name("url_terms.csv")
SOFT_HITS = 2
#: A vocabulary goes to every task, so it may not grow with the data.
MOST_TERMS = 1_000_000

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Vocabulary(NamedTuple):
    """Terms in lower case; one strict term rejects a url, soft ones only together."""

    strict: tuple[str, ...]
    soft: tuple[str, ...]


def _vocabulary(rows: Iterable[tuple[str | None, str | None, str | None]], langs: Iterable[str] | None) -> Vocabulary:
    terms: dict[str, set[str]] = {"strict": set(), "soft": set()}
    langs = None if langs is None else set(langs)
    for term, kind, lang in rows:
        if term and (langs is None or lang in langs):
            if kind not in terms:
                raise ValueError(f"term {term!r} is neither strict nor soft but {kind!r}")
            terms[kind].add(term.lower())
    return Vocabulary(tuple(sorted(terms["strict"])), tuple(sorted(terms["soft"] - terms["strict"])))


def read_vocabulary(file: str | Path = TERMS_FILE, langs: Iterable[str] | None = None) -> Vocabulary:
    """The vocabulary in a CSV file with columns ``term``, ``kind`` (``strict`` or ``soft``) and ``lang``; all languages unless named."""
    with open(file, encoding="utf-8", newline="") as lines:
        return _vocabulary([(row["term"], row["kind"], row["lang"]) for row in csv.DictReader(lines)], langs)


def vocabulary_in(table: DataFrame, langs: Iterable[str] | None = None) -> Vocabulary:
    """The vocabulary in a table with the same columns, of at most MOST_TERMS rows; a null term is passed over."""
    rows = table.select("term", "kind", "lang").limit(MOST_TERMS + 1).collect()
    if len(rows) > MOST_TERMS:
        raise ValueError(f"a vocabulary may have {MOST_TERMS} terms at most")
    return _vocabulary(map(tuple, rows), langs)


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, term in enumerate([*strict, *soft]):
        found.add_word(term, (number, len(term), number < len(strict)))
    found.make_automaton()
    return found


def term_hits(url: str | None, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Distinct strict and soft terms that stand alone in ``url``, in any case."""
    text, hits = (url or "").lower(), set()
    for last, (number, length, strict) in terms.iter(text):
        first = last - length + 1
        if not (first and text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
            hits.add((strict, number))
    strict = sum(s for s, _ in hits)
    return strict, len(hits) - strict


def vocabulary_hits(url: Column, vocabulary: Vocabulary) -> Column:
    """Struct of the distinct ``strict`` and ``soft`` terms in each url; a null url has none."""
    strict, soft = vocabulary

    @F.arrow_udf("struct<strict:int,soft:int>")
    def hits(column: pa.Array) -> pa.Array:
        terms = automaton(strict, soft)
        found = np.array([term_hits(u, terms) for u in column.to_pylist()], np.int32).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["strict", "soft"])

    return hits(url)


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def rule_for(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule (``host/path``) that fits: the host or a domain above it, and the start of the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], vocabulary: Vocabulary | None = None, soft_hits: int = SOFT_HITS, url: str = "url") -> DataFrame:
    """``pages`` with a column ``judged``: host, path, rule, hits and verdict (``allow`` or ``block``).

    ``rules`` maps ``host/path`` to a verdict and goes before the vocabulary,
    which is that of TERMS_FILE unless given.  A null url, or one without
    ``://``, has an empty host and path and fits no rule; a null is allowed.
    A column that is already named ``judged`` is replaced, all others stay;
    repeated rows are judged alike; an empty table stays empty.
    """
    p = unused_prefix(pages)
    at, hits, rule = F.col(f"{p}at"), F.col(f"{p}hits"), F.col(f"{p}rule")
    place = F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    held = pages.withColumns({f"{p}at": place, f"{p}hits": vocabulary_hits(F.col(url), vocabulary or read_vocabulary())})
    held = held.withColumn(f"{p}rule", rule_for(at["host"], at["path"], rules))
    by_rule = F.coalesce(*(F.when(rule == fits, F.lit(verdict)) for fits, verdict in rules.items()), F.lit(None).cast("string"))
    by_terms = F.when((hits["strict"] > 0) | (hits["soft"] >= soft_hits), "block").otherwise("allow")
    judged = F.struct(at["host"].alias("host"), at["path"].alias("path"), rule.alias("rule"), hits["strict"].alias("strict"), hits["soft"].alias("soft"), F.coalesce(by_rule, by_terms).alias("verdict"))
    return held.withColumn("judged", judged).drop(f"{p}at", f"{p}hits", f"{p}rule")
