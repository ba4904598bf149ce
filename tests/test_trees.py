"""Boosted and pruned trees on rows whose signal is known."""

import numpy as np
from pyspark.sql import functions as F

from tallakit.ml import boosting, classifiers


def _rows(spark, n=3000, seed=1):
    """Label 1 is likelier where the first feature is large and the third is 1; the second is noise."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.normal(size=n), rng.integers(0, 2, n)]).astype(float)
    y = rng.random(n) < np.where((x[:, 0] > 0.5) & (x[:, 2] == 1), 0.8, 0.1)
    rows = [(f"k{i}", int(label), [float(v) for v in row]) for i, (label, row) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, "LLAVE_NINIO string, label int, features array<double>")


def test_one_class_and_constant_features(spark):
    rows = _rows(spark, 50).withColumn("features", F.array(F.lit(1.0), F.lit(0.0)))
    for name in ("gbt", "decision_tree", "random_forest"):
        assert classifiers.make(name).fit(rows).score(rows).select("probability").distinct().count() == 1
        alone = rows.withColumn("label", F.lit(0))
        assert classifiers.make(name).fit(alone).score(rows).where("probability < 0.01").count() == 50


def test_summary_counts_every_row(spark):
    rows = _rows(spark, 500)
    summary = boosting.summarize(rows, boosting.bin_edges(rows))
    assert summary.counts.sum(0).tolist() == [rows.where("label = 0").count(), rows.where("label = 1").count()]


def test_saved_trees_are_the_same():
    rng = np.random.default_rng(3)
    summary = boosting.Summary([np.arange(10.0), np.array([0.5])], np.column_stack([rng.integers(0, 11, 80), rng.integers(0, 2, 80)]).astype(np.uint8),
                               rng.integers(1, 9, (80, 2)).astype(float))
    model = boosting.grow(summary, boosting.Boosting(trees=20, depth=4, subsample=0.8))
    values = rng.normal(5, 4, size=(40, 2))
    assert np.array_equal(model.probabilities(values), boosting.Trees.from_bytes(model.to_bytes()).probabilities(values))
