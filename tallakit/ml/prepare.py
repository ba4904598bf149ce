"""Model inputs: the stratified split, the fitted feature encoder and class weights.

Everything is fitted on training rows only. Fitting needs a handful of
numbers (means, deviations, the category lists of coded columns, two class
counts), which are aggregated on the cluster and brought to the driver; the
transforms themselves are plain column expressions, so scoring any number of
rows stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.operators.ranking import rank_within

SEED = 42
TEST_FRACTION = 0.2
KEY = "LLAVE_NINIO"


def seeded_hash(key: str, seed: int = SEED) -> Column:
    """Reproducible pseudo-random order of a key: first 8 hex digits of md5('<seed>:<key>')."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10).cast("long")


def class_test_counts(n0: int, n1: int, fraction: float = TEST_FRACTION) -> tuple[int, int]:
    """Test rows per class: they sum to ceil(fraction * n) and each is within one of its share."""
    total = math.ceil(fraction * (n0 + n1) - 1e-9)
    a, b = fraction * n0, fraction * n1
    k1 = math.floor(b + 1e-9)
    if total - k1 - a > 1:
        k1 += 1
    k1 = min(k1, n1)
    return total - k1, k1


def stratified_split(df: DataFrame, label: str = spec.LABEL, key: str = KEY, seed: int = SEED,
                     fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` ('train' or 'test'), stratified by ``label``.

    Inside each class, rows are ranked by a seeded hash of the key (ties by the
    key); the first k rows of a class are test rows. The ranking is a
    range-partitioned global order, never a single-task window, and the
    assignment depends only on seed and key, not on partitioning.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    k0, k1 = class_test_counts(counts.get(0, 0), counts.get(1, 0), fraction)
    ranked = rank_within(df, label, [seeded_hash(key, seed), F.col(key)], rank_col="_class_rank")
    limit = F.when(F.col(label) == 1, F.lit(k1)).otherwise(F.lit(k0))
    return ranked.withColumn(
        "split", F.when(F.col("_class_rank") <= limit, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_class_rank")


@dataclass
class FeatureEncoder:
    """Standard scaling of numeric columns followed by one-hot indicators of coded columns."""

    numeric: tuple[str, ...] = spec.MODEL_NUMERIC
    categorical: tuple[str, ...] = spec.MODEL_CATEGORICAL
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    def fit(self, train: DataFrame) -> "FeatureEncoder":
        """Means and population deviations (0 counts as 1), and sorted training categories."""
        aggs = []
        for c in self.numeric:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        # Category lists of coded columns are bounded by their code lists.
        aggs += [F.array_sort(F.collect_set(c)).alias(f"v_{c}") for c in self.categorical]
        row = train.agg(*aggs).first()
        for c in self.numeric:
            m, s = row[f"m_{c}"], row[f"s_{c}"]
            self.means[c] = float(m) if m is not None else 0.0
            self.stds[c] = float(s) if s else 1.0
        for c in self.categorical:
            self.categories[c] = sorted(row[f"v_{c}"] or [])
        return self

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.categories.values())

    def scaled(self) -> list[Column]:
        return [((F.col(c) - F.lit(self.means[c])) / F.lit(self.stds[c])).alias(f"{c}_z") for c in self.numeric]

    def indicators(self) -> list[Column]:
        out = []
        for c in self.categorical:
            for v in self.categories[c]:
                out.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out

    def onehot(self) -> Column:
        ind = self.indicators()
        return F.array(*ind) if ind else F.array().cast("array<double>")

    def features(self) -> Column:
        """Dense feature list: scaled numerics, then one-hot indicators."""
        return F.array(*[(F.col(c) - F.lit(self.means[c])) / F.lit(self.stds[c]) for c in self.numeric],
                       *self.indicators())

    def fitted_categories(self, spark) -> DataFrame:
        rows = [(c, i, v) for c in self.categorical for i, v in enumerate(self.categories[c])]
        return spark.createDataFrame(rows, "feature string, idx int, category string")

    def to_json(self) -> str:
        return json.dumps({"numeric": list(self.numeric), "categorical": list(self.categorical),
                           "means": self.means, "stds": self.stds, "categories": self.categories},
                          ensure_ascii=False, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureEncoder":
        d = json.loads(text)
        return cls(tuple(d["numeric"]), tuple(d["categorical"]), d["means"], d["stds"], d["categories"])


def encode(df: DataFrame, encoder: FeatureEncoder, label: str = spec.LABEL) -> DataFrame:
    """Key, split (when present), label and the feature list of every row."""
    keep = [KEY] + (["split"] if "split" in df.columns else [])
    lab = [F.col(label).cast("int").alias("label")] if label in df.columns else []
    return df.select(*keep, *lab, encoder.features().alias("features"))


def with_vector(df: DataFrame, source: str = "features", target: str = "fv") -> DataFrame:
    """The feature list as an ML vector column for Spark ML estimators."""
    return df.withColumn(target, array_to_vector(F.col(source)))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class with balanced weights N / (2 n) and the positive weight n0 / n1."""
    spark = train.sparkSession
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    total = n0 + n1
    rows = []
    for lab, n in ((0, n0), (1, n1)):
        balanced = total / (2.0 * n) if n else None
        if lab == 0:
            pos = 1.0 if n0 else None
        else:
            pos = (n0 / n1) if n1 else None
        rows.append((lab, n, balanced, pos))
    return spark.createDataFrame(rows, "label int, n bigint, balanced_weight double, pos_weight double")


def weight_column(weights: DataFrame, kind: str = "balanced_weight", label: str = "label") -> Column:
    """Per-row weight expression from a two-row class weight table."""
    w = {r["label"]: r[kind] for r in weights.collect()}
    return F.when(F.col(label) == 1, F.lit(w.get(1) or 1.0)).otherwise(F.lit(w.get(0) or 1.0))
