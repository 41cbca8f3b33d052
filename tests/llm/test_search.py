from __future__ import annotations

import math

import numpy as np

from shopmarts.llm import metric_tree, queries
from shopmarts.llm.storage import stored
from tests.llm.conftest import table


def plain(rows, is_query, k=10):
    """Compare each query with every row."""
    whole = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, x in whole:
        if is_query(q):
            best = sorted((-int(x @ y), i) for i, y in whole if i != q and len(y) == len(x))[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def test_whole_table(spark, small):
    rows = [(r.vec_id, r.embedding) for r in table(spark, small, "embeddings").collect()]
    assert sorted(map(tuple, queries.nearest_vectors(spark, small).collect())) == plain(rows, lambda i: i % 100 == 0)


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.choice([0.0, 0.25, 0.5], 3).tolist()) for i in range(400)] + [(i, [0.1, 0.2, 0.3]) for i in range(400, 800)]
    rows += [(800, None), (801, [0.1, None, 0.2]), (802, [float("nan"), 0.0, 0.0]), (803, [float("inf"), 0.0, 0.0]), (None, [1.0, 1.0, 1.0]), (804, []), (805, [1.0, 1.0])]
    vectors = stored(metric_tree.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "vectors")
    trees = stored(metric_tree.build_trees(vectors, tree_vectors=150), "trees")
    found = metric_tree.search_trees(trees, vectors.filter("vec_id % 7 = 0"), k=10)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 7 == 0)


def test_large_components_stay_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(rng.choice([-1, 1]) * (2**21 + rng.integers(0, 4))), float(rng.integers(0, 9))]) for i in range(300)]
    vectors = stored(metric_tree.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vectors")
    found = metric_tree.search_trees(stored(metric_tree.build_trees(vectors), "trees"), vectors.filter("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 20 == 0)


def test_bounds_save_computations():
    rng = np.random.default_rng(4)
    x = np.rint(rng.normal(0, 900, (40, 1, 4)) + rng.normal(0, 20, (40, 100, 4))).reshape(-1, 4)
    norm = float((x**2).sum(1).max())
    lifted = np.column_stack([x, np.sqrt(norm - (x**2).sum(1))])
    tree = metric_tree.Tree(metric_tree.build_pages(np.arange(len(x)), x, lifted, entries=32), norm)
    for q in range(20):
        best = sorted((-int(x[q] @ y), i) for i, y in enumerate(x) if i != q)[:5]
        assert tree.search(q, x[q], 5, norm) == [(-s, i) for s, i in best]
    assert tree.computed < 20 * len(x) / 3


def test_empty_table(spark):
    vectors = metric_tree.quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert metric_tree.search_trees(stored(metric_tree.build_trees(vectors), "trees"), vectors).count() == 0
