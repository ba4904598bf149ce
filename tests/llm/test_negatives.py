"""Hard negatives against comparing every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallakit.llm import negatives


def plain(rows, positives=5, kept=10, low=30, high=90):
    whole = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows}
    found = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, a = whole[anchor]
        scores = sorted(((-int(v @ a), i) for i, (_, v) in whole.items() if i != anchor))
        alike = [(-s, i) for s, i in scores if whole[i][0] == label][:positives]
        for ps, p in alike:
            fit = [(-s, i) for s, i in scores if whole[i][0] != label and low * ps <= -100 * s <= high * ps][:kept]
            found += [(anchor, p, n, i, ps, s) for n, (s, i) in enumerate(fit, 1)]
    return sorted(found)


@pytest.fixture
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    values = (centres[rng.integers(0, 12, 700)] + 0.2 * rng.normal(size=(700, 6))).astype(np.float32)
    values[100:250] = values[100]  # a third of all rows may be alike
    values[300] = 0
    return [(k, v.tolist(), int(rng.integers(0, 4))) for k, v in enumerate(values)]


def test_equals_brute_force(spark, vectors, monkeypatch):
    for name, value in (("LEAF", 60), ("BLOCK", 40), ("ANCHORS", 16), ("FAN", 4), ("LEAST", 8)):
        monkeypatch.setattr(negatives, name, value)  # a deep tree with several blocks in a leaf
    odd = [(900, None, 1), (910, [float("nan")] * 6, 1), (920, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (930, [1.0] * 6, None), (None, [1.0] * 6, 1), (940, [1e30] * 6, 1)]
    table = spark.createDataFrame(vectors + vectors[:30] + odd, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    found = sorted(map(tuple, negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert found == plain(vectors)


def test_leaves_are_left_out_only_if_no_row_fits(vectors, monkeypatch):
    for name, value in (("LEAF", 30), ("FAN", 4), ("LEAST", 8)):
        monkeypatch.setattr(negatives, name, value)
    whole = np.floor(256 * np.array([v for _, v, _ in vectors]))
    tree = negatives.Tree(whole, len(whole), float((whole**2).sum(1).max()))

    def visit(number, away, choice):
        node = tree.nodes[number]
        for k in np.unique(choice):
            node.low[:, k], node.high[:, k] = away[choice == k].min(0), away[choice == k].max(0)

    leaf, scores = tree.leaf_of(whole, visit), whole @ whole.T
    low, high = 0.8 * scores.max(1, keepdims=True), 0.9 * scores.max(1, keepdims=True)
    reached = tree.reached(whole, low, high)
    fits = (scores >= low) & (scores <= high)
    assert all(reached[a, leaf[b]] for a, b in zip(*np.nonzero(fits)))
    assert tree.leaves > 10 and reached.mean() < 0.7


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
