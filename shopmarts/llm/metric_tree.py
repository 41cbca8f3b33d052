"""Exact top-k inner-product search with M-trees.

Inner products become distances by one more component: with M the largest
norm, x gets sqrt(M^2 - |x|^2) and a query gets 0, so the nearest vectors are
those of the highest product.  Vectors are spread over trees of bounded size.
A tree is a table of pages: an inner page routes to child pages by centre and
covering radius, a leaf holds vectors with their distances to its centre.  A
search opens pages best first, leaves out those whose radius keeps them out of
reach, and inside a leaf computes only products that the stored distances do
not already exclude.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per tree, and entries per page.
TREE_VECTORS = 20_000
PAGE_ENTRIES = 128
#: Queries that one task searches a tree for at a time.
QUERY_BLOCK = 1024

PAGES = (
    "tree long, page long, parent long, leaf boolean, centre array<double>, radius double, parent_distance double, "
    "vec_ids array<long>, distances array<double>, vectors binary"
)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column with rows of one length as a matrix."""
    return np.array(column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def _split(points: np.ndarray, entries: int) -> list[np.ndarray]:
    """Deal points out to at most ``entries`` groups around centres that lie far apart."""
    wanted = min(entries, -(-len(points) // (entries // 2)))
    centres, far = [0], np.full(len(points), np.inf)
    while len(centres) < wanted:
        far = np.minimum(far, ((points - points[centres[-1]]) ** 2).sum(1))
        if far.max() == 0:
            break
        centres.append(int(far.argmax()))
    c = points[centres]
    nearest = ((c**2).sum(1) - 2 * points @ c.T).argmin(1)
    groups = [np.flatnonzero(nearest == i) for i in range(len(c))]
    # Equal points can't be told apart by distance; cut what doesn't get smaller into even parts.
    return [g for g in groups if len(g)] if len(c) > 1 and max(map(len, groups)) < len(points) else np.array_split(np.arange(len(points)), max(2, wanted))


def build_pages(ids: np.ndarray, vectors: np.ndarray, lifted: np.ndarray, entries: int = PAGE_ENTRIES) -> list[dict]:
    """All pages of one tree, parents before children."""
    # Vectors take 4 bytes a component where that is enough for all of the tree.
    stored_as = "<i4" if np.abs(vectors).max(initial=0) < 1 << 31 else "<i8"
    pages: list[dict] = []
    todo = [(np.arange(len(ids)), -1)]
    while todo:
        at, parent = todo.pop()
        points = lifted[at]
        centre = points.mean(0)
        distance = np.sqrt(((points - centre) ** 2).sum(1))
        page = {"page": len(pages), "parent": parent, "leaf": len(at) <= entries, "centre": centre, "radius": float(distance.max())}
        above = pages[parent]["centre"] if parent >= 0 else centre
        page["parent_distance"] = float(np.sqrt(((centre - above) ** 2).sum()))
        pages.append(page)
        if page["leaf"]:
            order = np.argsort(distance, kind="stable")
            page |= {"vec_ids": ids[at[order]], "distances": distance[order], "vectors": vectors[at[order]].astype(stored_as).tobytes()}
        else:
            todo += [(at[g], page["page"]) for g in _split(points, entries)]
    return pages


class Tree:
    """One tree read back from its pages."""

    def __init__(self, pages: list[dict], top_norm: float):
        # Doubles multiply faster, but hold products only up to 2^53; beyond, 64-bit integers do.
        exact = top_norm < 1 << 52
        self.whole = np.float64 if exact else np.int64
        self.pages = {p["page"]: p for p in pages}
        self.children: dict[int, list[int]] = {}
        for p in pages:
            self.children.setdefault(p["parent"], []).append(p["page"])
            p["centre"] = np.asarray(p["centre"])
            if p["leaf"]:
                p["vec_ids"], p["distances"] = np.asarray(p["vec_ids"]), np.asarray(p["distances"])
                width = len(p["vectors"]) // (len(p["vec_ids"]) * (len(p["centre"]) - 1))
                p["vectors"] = np.frombuffer(p["vectors"], f"<i{width}").reshape(len(p["vec_ids"]), -1).astype(np.float64 if exact else np.int64)
        self.routes = {
            parent: (np.stack([self.pages[c]["centre"] for c in kids]), np.array([self.pages[c]["radius"] for c in kids]), np.array([self.pages[c]["parent_distance"] for c in kids]))
            for parent, kids in self.children.items()
        }
        self.computed = 0

    def search(self, query_id: int, query: np.ndarray, k: int, top_norm: float) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) other than the query's own: highest score first, ties by id."""
        point, query = np.append(query, 0.0).astype(np.float64), query.astype(self.whole)
        square = float(point @ point) + top_norm
        slack = 1e-6 * (1 + np.sqrt(square))
        scores, ids, reach = np.empty(0, np.int64), np.empty(0, np.int64), np.inf
        centres, radii, _ = self.routes[-1]
        d = float(np.sqrt(((centres[0] - point) ** 2).sum()))
        heap = [(max(0.0, d - radii[0]), self.children[-1][0], d)]
        while heap and heap[0][0] <= reach + slack:
            _, number, d = heapq.heappop(heap)
            page = self.pages[number]
            if page["leaf"]:
                # |d - stored distance| is a lower bound on the true distance.
                near = slice(*np.searchsorted(page["distances"], [d - reach - slack, d + reach + slack]))
                found, score = page["vec_ids"][near], (page["vectors"][near] @ query).astype(np.int64)
                self.computed += len(found)
                ids, scores = np.append(ids, found[found != query_id]), np.append(scores, score[found != query_id])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(ids) == k:
                    reach = float(np.sqrt(max(0.0, square - 2 * scores[-1])))
                continue
            centres, radii, above = self.routes[number]
            within = np.flatnonzero(np.abs(d - above) - radii <= reach + slack)
            distance = np.sqrt(((centres[within] - point) ** 2).sum(1))
            for child, dist in zip(within.tolist(), distance.tolist()):
                if dist - radii[child] <= reach + slack:
                    heapq.heappush(heap, (max(0.0, dist - radii[child]), self.children[number][child], dist))
        return list(zip(scores.tolist(), ids.tolist()))


def quantised(embeddings: DataFrame, scale: int = 1024, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x) in 64 bits, which products must fit as well.

    Vectors that are null, empty or hold a null or non-finite component are left out, as are rows without id.
    """
    x = F.transform(vector, lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = embeddings.filter(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & F.coalesce(whole, F.lit(False)))
    return kept.select("vec_id", F.transform(x, lambda v: F.floor(scale * v)).alias("vector"))


def build_trees(vectors: DataFrame, tree_vectors: int = TREE_VECTORS) -> DataFrame:
    """The index: all pages of all trees over ``vec_id`` and integer ``vector`` (see PAGES).

    Trees are dealt by a hash of id and place, so equal vectors and repeated ids spread evenly.
    """
    total = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)).alias("norm")).first()
    trees, norm = max(1, -(-total.n // tree_vectors)), float(total.norm or 0)
    schema = pa.schema([("tree", pa.int64()), ("page", pa.int64()), ("parent", pa.int64()), ("leaf", pa.bool_()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()), ("parent_distance", pa.float64()), ("vec_ids", pa.list_(pa.int64())), ("distances", pa.list_(pa.float64())), ("vectors", pa.binary())])

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        whole = _matrix(table["vector"].chunk(0))
        x = whole.astype(np.float64)
        lifted = np.column_stack([x, np.sqrt(np.maximum(0, norm - (x**2).sum(1)))])
        pages = build_pages(table["vec_id"].to_numpy(), whole, lifted)
        return pa.Table.from_pylist([{"tree": key[0].as_py(), **p} for p in pages], schema)

    # Vectors of different length never meet: each length has trees of its own.
    place = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(trees))
    dealt = vectors.withColumn("tree", F.size("vector") * F.lit(1 << 32) + place)
    return dealt.groupBy("tree").applyInArrow(build, PAGES).withColumn("top_norm", F.lit(norm))


def search_trees(trees: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Ties go to the smaller ``vec_id``; a query's own id never counts.  Where
    there are fewer than ``k`` other vectors of the query's length, all are returned.  ``trees`` is a
    stored table of :func:`build_trees`.  Queries are searched in blocks, and
    each tree is read once per block.
    """
    trees_there = trees.select("tree").distinct()
    blocks = queries.select(F.col("vec_id").alias("query_id"), "vector").distinct()
    count = max(1, -(-blocks.count() // QUERY_BLOCK))
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(count)))
    asked = trees_there.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).withColumn("block", F.col("block").cast("long"))
    paged = trees.join(asked, "tree")
    sent = blocks.join(asked, "block").toDF("sent_block", "query_id", "vector", "sent_tree")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            pages = left.to_pylist()
            tree, norm = Tree(pages, pages[0]["top_norm"]), pages[0]["top_norm"]
            for q in right.select(["query_id", "vector"]).to_pylist():
                if len(q["vector"]) + 1 != len(pages[0]["centre"]):
                    continue
                out += [{"query_id": q["query_id"], "vec_id": v, "score": s} for s, v in tree.search(q["query_id"], np.array(q["vector"], np.int64), k, norm)]
        return pa.Table.from_pylist(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))

    found = paged.groupBy("tree", "block").cogroup(sent.groupBy("sent_tree", "sent_block")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
