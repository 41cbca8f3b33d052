"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Every text becomes its set of word shingles and a MinHash signature.  Equal
sets are one node.  Nodes whose signatures agree in a whole band are
candidates; their signatures are compared batch by batch, and a pair is given
up as soon as its similarity is, given the matches so far, almost surely below
the threshold.  What survives is compared on the full sets.

Nodes that share a band are first compared with a few of them, the hubs, which
joins large groups without forming their pairs.  Only where a band still holds
nodes of different groups after that, all its remaining pairs are compared:
signatures within the band, then full texts between the blocks they live in.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from shopmarts.llm.columns import unused_prefix
from shopmarts.llm.components import components
from shopmarts.llm.storage import stored
from shopmarts.llm.text import LOWER, Texts, mix, slices, texts, windows, words

WORDS = 5
BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
#: Hashes compared at a time, and the probability accepted, per look, of giving up a pair that is similar enough.
BATCH = 25
MISS = 1e-6
#: Hubs per band after the first round.
HUBS = 4
#: Nodes that one task compares with as many others, and the shingles that their texts may hold together.
BLOCK = 1000
BLOCK_SHINGLES = 1 << 21

_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW48 = np.uint64((1 << 48) - 1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (48 bits) of all texts, ascending within each text, and where each text's begin."""
    text = texts(column)
    w = words(Texts(LOWER[text.data], text.offsets))
    n, doc = np.diff(w.first), w.doc
    run, at = windows(w, WORDS)
    runs, docs = [run], [doc[at]]
    for short in range(1, WORDS):
        if (n == short).any():
            run, at = windows(w, short)
            whole = n[doc[at]] == short
            runs.append(mix(run[whole] + np.uint64(short)))
            docs.append(doc[at][whole])
    key = (np.concatenate(docs).astype(np.uint64) << np.uint64(48)) | (np.concatenate(runs) & _LOW48)
    key = np.sort(key)
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    first = np.searchsorted(key, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(48))
    return key & _LOW48, first


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of HASHES minima for each text that has shingles; 16 bits of each, which tell shingles apart."""
    x = mix(sets)
    start = first[:-1][np.diff(first) > 0]
    out = np.empty((len(start), HASHES), np.uint16)
    for i, factor in enumerate(_FACTORS if len(start) else ()):
        out[:, i] = np.minimum.reduceat(x * factor, start) >> np.uint64(24) & np.uint64(0xFFFF)
    return out


SKETCH = StructType([StructField("n_shingles", LongType()), StructField("node", BinaryType()), StructField("signature", BinaryType())])


@F.arrow_udf(returnType=SKETCH)
def sketch(text: pa.Array) -> pa.Array:
    """Set size, a 128-bit hash of the whole set, and the signature; both null without words."""
    sizes, nodes, signed = [], [], []
    for part in slices(pa.record_batch([text], names=["text"]), "text"):
        sets, first = shingle_sets(part.column(0))
        totals = np.zeros((2, len(sets) + 1), np.uint64)
        np.cumsum(mix(sets), out=totals[0, 1:])
        np.cumsum(mix(sets ^ np.uint64(0xA5A5A5A5A5A5)), out=totals[1, 1:])
        node = np.ascontiguousarray((totals[:, first[1:]] - totals[:, first[:-1]]).T)
        n, rows = np.diff(first), iter(signatures(sets, first))
        sizes.append(n)
        nodes += [row.tobytes() if k else None for row, k in zip(node, n)]
        signed += [next(rows).tobytes() if k else None for k in n]
    n = np.concatenate([np.empty(0, np.int64), *sizes]).astype(np.int64)
    return pa.StructArray.from_arrays([pa.array(n), pa.array(nodes, pa.binary()), pa.array(signed, pa.binary())], names=SKETCH.names)


def bands(signature: Column) -> Column:
    """One key per band, from the signature's bytes."""
    width = 2 * ROWS
    return F.array(*(F.xxhash64(F.lit(b), F.substring(signature, 1 + b * width, width)) for b in range(BANDS)))


@lru_cache
def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """After each batch, the fewest matches at which a pair stays in the race.

    With a uniform prior, m matches of n give the similarity a Beta(m + 1, n - m + 1)
    posterior; its mass above the threshold is a binomial sum.
    """
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        mass = 0.0
        for m in range(n + 1):
            mass += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if mass >= miss:
                least.append(m)
                break
    return least


def survivors(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``b`` may be similar to their row of ``a``, or to its only one; given-up pairs aren't compared further."""
    alive, matches = np.arange(len(b)), np.zeros(len(b), np.int64)
    for i, least in enumerate(least_matches(threshold)):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + ((a if len(a) == 1 else a[alive])[:, part] == b[alive, part]).sum(1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    out = np.zeros(len(b), bool)
    out[alive] = True
    return out


def _signed(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def may_be_similar(a: Column, b: Column, threshold: float) -> Column:
    @F.arrow_udf(returnType=BooleanType())
    def judged(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(survivors(_signed(x), _signed(y), threshold))

    return judged(a, b)


def are_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two texts' full shingle sets share ``percent`` of their union."""

    @F.arrow_udf(returnType=BooleanType())
    def judged(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch([x, y], names=["x", "y"]), "x"):
            (left, i), (right, j) = shingle_sets(part.column(0)), shingle_sets(part.column(1))
            for k in range(part.num_rows):
                l, r = left[i[k] : i[k + 1]], right[j[k] : j[k + 1]]
                shared = len(l) + len(r) - len(np.union1d(l, r))
                out.append(100 * shared >= percent * (len(l) + len(r) - shared))
        return pa.array(out, pa.bool_())

    return judged(a, b)


def rest_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``i``, ``j`` of home blocks that hold candidates of different groups.

    ``members`` has a row per band and node.  Nodes that share a band are
    compared by signature, in parts of BLOCK nodes.
    """
    parts = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = members.join(stored(parts, "band_parts"), "band").withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = placed.withColumn("other", other).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        root = np.unique(np.array(table["root"].to_pylist(), object), return_inverse=True)[1]
        # The largest group comes last: its own pairs are never looked at.
        largest = root == np.bincount(root).argmax()
        order = np.argsort(largest, kind="stable")
        root, own, size, signed = root[order], table["own"].to_numpy()[order], table["n_shingles"].to_numpy()[order], _signed(table["signature"])[order]
        homes, home = np.unique(table["home"].to_numpy()[order], return_inverse=True)
        same, met = key[1].as_py() == key[2].as_py(), np.zeros((len(homes), len(homes)), bool)
        for k in range(np.count_nonzero(~largest)):
            new = ~met[home[k], home[k + 1 :]] & (root[k + 1 :] != root[k]) & (same | (own[k + 1 :] != own[k]))
            rest = np.flatnonzero(new & _sizes_allow(size[k], size[k + 1 :], percent)) + k + 1
            near = home[rest[survivors(signed[k : k + 1], signed[rest], percent / 100)]]
            met[home[k], near] = met[near, home[k]] = True
        i, j = np.nonzero(np.triu(met))
        return pa.table({"i": homes[i], "j": homes[j]})

    columns = placed.select("band", "i", "j", "own", "node", "home", "root", "n_shingles", "signature")
    found = columns.groupBy("band", "i", "j").applyInArrow(compare, "i long, j long")
    return found.select(F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")).distinct()


def block_links(blocks: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links between groups among the full texts of each pair of home blocks.

    Texts travel once per pair of blocks, not once per candidate, and within a
    task no pair is compared whose groups are linked already.
    """
    sides = blocks.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("home"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        parts = [shingle_sets(part.column("text")) for batch in table.to_batches() for part in slices(batch, "text")]
        sets = np.concatenate([part for part, _ in parts])
        size = np.concatenate([np.diff(first) for _, first in parts]).astype(np.int64)
        first = np.concatenate([[0], np.cumsum(size)])
        node, home, signed = table["node"].to_pylist(), table["home"].to_numpy(), _signed(table["signature"])
        root = np.unique(np.array(table["root"].to_pylist(), object), return_inverse=True)[1]
        same, a, b = key[0].as_py() == key[1].as_py(), [], []
        for k in range(len(node) - 1):
            new = (root[k + 1 :] != root[k]) & (same | (home[k + 1 :] != home[k]))
            rest = np.flatnonzero(new & _sizes_allow(size[k], size[k + 1 :], percent)) + k + 1
            rest = rest[survivors(signed[k : k + 1], signed[rest], percent / 100)]
            if not len(rest):
                continue
            own, start = sets[first[k] : first[k + 1]], np.concatenate([[0], np.cumsum(size[rest])[:-1]])
            theirs = sets[np.repeat(first[rest] - start, size[rest]) + np.arange(size[rest].sum())]
            shared = np.add.reduceat((own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).astype(np.int64), start)
            for m in rest[100 * shared >= percent * (size[k] + size[rest] - shared)]:
                if root[m] != root[k]:
                    root[root == root[m]] = root[k]
                    a.append(node[k])
                    b.append(node[m])
        return pa.table([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    placed = sides.join(nodes, "home").select("i", "j", "home", "node", "root", "signature", "text")
    return placed.groupBy("i", "j").applyInArrow(compare, "a binary, b binary")


def _sizes_allow(n: int, others: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(n, others) >= percent * np.maximum(n, others)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets share at least ``percent`` of their union.

    Returns a row per document: ``doc_id``, ``row_key`` (a hash of id and
    text), ``group_key`` (the same within a group, null for a text without
    words), ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links) and ``kept`` (whether that is its own).

    Words are lower-cased (A-Z) and whole texts used.  A text of fewer than
    five words is one shingle; a null, empty or blank text has none, links
    with nothing and is kept.  Repeated rows fall together; a null id is never
    the smallest unless the group has no other; an empty table gives no rows.
    """
    threshold = percent / 100
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sketched = stored(keyed.withColumn("sketch", sketch("text")).select("doc_id", "row_key", "sketch.*"), "sketches")
    heads = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "n_shingles", "signature")).alias("head")
    nodes = sketched.filter("node is not null").groupBy("node").agg(heads)
    nodes = stored(nodes.select("node", F.col("head.doc_id").alias("first_id"), "head.row_key", "head.n_shingles", "head.signature"), "shingle_sets")

    # Bands that several nodes share.
    banded = nodes.select("node", "n_shingles", F.explode(bands(F.col("signature"))).alias("band"))
    counted = banded.groupBy("band").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    shared = stored(counted.filter("n > 1"), "shared_bands")
    # The original of many edited copies is nearer to each than they are to each other, so it shares most bands.
    members = stored(banded.drop("n_shingles").join(shared, "band"), "band_members")
    # A node lives with others of its fullest band, so that the nodes near it live in few blocks.
    central = members.groupBy("node").agg(F.sum("n").alias("near"), F.max(F.struct("n", "band", "size")).alias("fullest"))
    blocks = F.ceil(F.greatest(F.col("fullest.n") / BLOCK, F.col("fullest.size") / BLOCK_SHINGLES))
    home = F.xxhash64("fullest.band", F.pmod(F.xxhash64("node"), blocks))
    candidates = stored(central.select("node", "near", home.alias("home")).join(nodes, "node"), "candidates")
    members = stored(members.drop("n", "size").join(candidates.select("node", "near"), "node"), "ranked_members")
    needed = candidates.select("node", "row_key")
    text = stored(keyed.select("row_key", "text").join(needed, "row_key").groupBy("node").agg(F.first("text").alias("text")), "candidate_texts")

    def verified(pairs: DataFrame) -> DataFrame:
        signed = candidates.select("node", "signature", "n_shingles")
        both = pairs.join(signed.toDF("a", "x", "m"), "a").join(signed.toDF("b", "y", "n"), "b")
        both = both.filter(100 * F.least("m", "n") >= percent * F.greatest("m", "n"))
        pairs = stored(both.filter(may_be_similar(F.col("x"), F.col("y"), threshold)).select("a", "b"), "candidate_pairs")
        both = pairs.join(text.toDF("a", "x"), "a").join(text.toDF("b", "y"), "b")
        return stored(both.filter(are_similar(F.col("x"), F.col("y"), percent)).select("a", "b"), "confirmed_links")

    roots, total, turn = None, 0, 0

    def linked(found: DataFrame) -> int:
        """Join the groups that new links connect; links within a group are settled already."""
        nonlocal roots, total
        n = found.count()
        if n and roots is None:
            roots = components(found)
        elif n:
            ends = _with_roots(_with_roots(found.withColumnRenamed("a", "node"), roots).select(F.col("root").alias("a"), F.col("b").alias("node")), roots)
            joined = components(ends.select("a", F.col("root").alias("b")))
            moved = roots.join(joined.toDF("root", "new_root"), "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
            roots = stored(moved.union(joined), "group_roots")
        total += n
        return n

    while True:
        grouped = _with_roots(members, roots)
        # First the most central node of each band, then others by chance, the same ones in all bands.
        ranks = [F.xxhash64(F.lit(turn * HUBS + h), "node") for h in range(HUBS)] if turn else [-F.col("near")]
        hubs = F.array(*(F.min(F.struct(rank, "node", "root")).alias(f"h{h}") for h, rank in enumerate(ranks))).alias("hubs")
        mixed = stored(grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), hubs).filter("low != high"), "hubs")
        pairs = grouped.join(mixed.select("band", F.col("hubs.node").alias("hub"), F.col("hubs.root").alias("hub_root")), "band")
        pairs = pairs.select("node", "root", F.explode(F.arrays_zip("hub", "hub_root")).alias("h")).filter("root != h.hub_root")
        found = linked(verified(pairs.select(F.least("node", "h.hub").alias("a"), F.greatest("node", "h.hub").alias("b")).distinct()))
        if 100 * found <= total:
            break
        turn += 1
    # Hubs hardly link anything more: what still shares a band across groups is compared in full.
    grouped = _with_roots(members, roots)
    mixed = stored(grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high"), "mixed_bands")
    rest = grouped.join(mixed.select("band"), "band").join(candidates.select("node", "home", "signature", "n_shingles"), "node")
    unlinked = stored(rest_blocks(rest, percent), "block_pairs")
    full = _with_roots(candidates.select("node", "home", "signature"), roots).join(text, "node")
    linked(stored(block_links(unlinked, full, percent), "confirmed_links"))

    rooted = _with_roots(nodes.select("node", "first_id"), roots)
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("smallest")), "group_ids")
    named = stored(rooted.join(smallest, "root").select("node", F.col("smallest").alias("first_id"), "root"), "named_sets")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    out = sketched.drop("signature").join(named, "node", "left").withColumn("component_id", own)
    return out.select("doc_id", "row_key", F.col("root").alias("group_key"), "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _with_roots(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``rows`` with the root of each ``node``; a node without links is its own."""
    if roots is None:
        return rows.withColumn("root", F.col("node"))
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with the row of the smallest id from each group of :func:`near_duplicates`.

    Texts without words all stay.  Of rows with equal id and text, one stays.
    """
    judged = near_duplicates(docs, percent)
    # Rows are told apart by id and hash together: among very many rows, hashes alone would meet.
    p = unused_prefix(docs)
    doc_id, row_key = f"{p}doc_id", f"{p}row_key"
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    one = judged.filter("group_key is not null").groupBy("group_key").agg(first).select("first.doc_id", "first.row_key")
    kept = stored(one.union(judged.filter("group_key is null").select("doc_id", "row_key")), "kept_documents").toDF(doc_id, row_key)
    keyed = docs.withColumn(f"{p}key", F.xxhash64("doc_id", "text"))
    same = (keyed[f"{p}key"] == kept[row_key]) & keyed["doc_id"].eqNullSafe(kept[doc_id])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", f"{p}key"]).drop(f"{p}key")
