"""Stunting classifiers behind one interface: ``fit(train)`` then ``score(rows)``.

Training rows carry ``label`` (0/1) and ``features`` (array of doubles);
scored rows gain ``probability`` (of label 1). Spark ML estimators do the
fitting where Spark has the model. Linear discriminant analysis is fitted
from per-partition sums of outer products (map-side combine, then one
small reduce), the RBF-kernel SVM uses random Fourier features with a
linear SVM and a logistic calibration of its margin, the neighbour vote uses
the exact search of :mod:`tallakit.ml.neighbours`, boosted trees are those
of :mod:`tallakit.ml.boosting`, the random forest is that of :mod:`tallakit.ml.forest`, and the neural network
that of :mod:`tallakit.ml.network`.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallakit.ml.boosting import Boosting, Trees, bin_edges, grow_all, in_tasks, summarize
from tallakit.ml.forest import grow_forest
from tallakit.ml.neighbours import neighbours_of_rows
from tallakit.ml.network import train_network
from tallakit.ml.tree import pruned_tree

SEED = 42
FEATURES_VECTOR = "fv"


def _vec(df: DataFrame) -> DataFrame:
    return df.withColumn(FEATURES_VECTOR, array_to_vector(F.col("features")))


def balanced_weights(train: DataFrame) -> tuple[float, float, float]:
    """(weight of label 0, weight of label 1, n0 / n1) from the training class counts."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    n = n0 + n1
    return (n / (2.0 * n0) if n0 else 1.0), (n / (2.0 * n1) if n1 else 1.0), (n0 / n1 if n1 else 1.0)


def _weighted(train: DataFrame, w0: float, w1: float) -> DataFrame:
    return train.withColumn("w", F.when(F.col("label") == 1, F.lit(w1)).otherwise(F.lit(w0)))


def dot(features: Column, weights: list[float]) -> Column:
    lit = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(features, lit, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def scored_by(model, rows: DataFrame) -> DataFrame:
    """Rows with the ``probability`` that a model of trees gives to their features."""
    at = rows.columns.index("features")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield batch.append_column("probability", pa.array(model.probabilities(values)))

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("probability", DoubleType())]))


#: Iterative fits pass over the rows hundreds of times; smaller partitions would cost more than they hold.
ROWS_PER_PARTITION = 50_000


def for_iterations(train: DataFrame) -> DataFrame:
    """Training rows in no more partitions than their number asks for."""
    return train.coalesce(max(1, train.count() // ROWS_PER_PARTITION))


class Classifier:
    """A fitted or unfitted stunting model."""

    name = "model"
    output = "probability"

    def fit(self, train: DataFrame) -> "Classifier":
        raise NotImplementedError

    def score(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError


class SparkMLClassifier(Classifier):
    """Wrapper of a Spark ML probabilistic classifier, optionally with class weights."""

    def __init__(self, name: str, estimator, weights: str | None = None):
        self.name, self.estimator, self.weights = name, estimator, weights
        self.model = None

    def _train_frame(self, train: DataFrame) -> DataFrame:
        if self.weights is None:
            return _vec(train)
        w0, w1, pos = balanced_weights(train)
        if self.weights == "pos_weight":
            w0, w1 = 1.0, pos
        return _vec(_weighted(train, w0, w1))

    def configure(self, train: DataFrame) -> None:
        """Hook for parameters that depend on the training rows."""

    def fit(self, train: DataFrame) -> "SparkMLClassifier":
        self.configure(train)
        est = self.estimator.copy().setFeaturesCol(FEATURES_VECTOR).setLabelCol("label")
        if self.weights is not None:
            est = est.setWeightCol("w")
        self.model = est.fit(self._train_frame(for_iterations(train)).withColumn("label", F.col("label").cast("double")))
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        model = self.model.copy()
        for col in ("predictionCol", "rawPredictionCol", "probabilityCol"):
            if model.hasParam(col):
                model.set(model.getParam(col), f"_{col}")
        out = model.transform(_vec(rows))
        p = vector_to_array(F.col("_probabilityCol"))[1]
        return out.withColumn("probability", p).drop(
            FEATURES_VECTOR, "_predictionCol", "_rawPredictionCol", "_probabilityCol")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)


class LogisticClassifier(SparkMLClassifier):
    """L2 logistic regression, C = 1 on the sum of class-weighted log-losses.

    Spark minimizes the weighted mean loss plus ``regParam * |w|^2 / 2``, so
    ``regParam = 1 / (C * total weight)`` gives the same optimum.
    """

    def __init__(self, c: float = 1.0, weights: str | None = "balanced_weight"):
        super().__init__("logistic", LogisticRegression(
            maxIter=200, tol=1e-8, elasticNetParam=0.0, standardization=False, fitIntercept=True), weights)
        self.c = c

    def configure(self, train: DataFrame) -> None:
        w0, w1, _ = balanced_weights(train)
        counts = {r["label"]: r["n"] for r in train.groupBy("label").count().withColumnRenamed(
            "count", "n").collect()}
        total = counts.get(0, 0) * w0 + counts.get(1, 0) * w1 if self.weights else sum(counts.values())
        self.estimator = self.estimator.copy().setRegParam(1.0 / (self.c * max(total, 1.0)))


def gaussian_nb() -> SparkMLClassifier:
    return SparkMLClassifier("gaussian_nb", NaiveBayes(modelType="gaussian"))


class TreeClassifier(Classifier):
    """Class-weighted decision tree up to 30 levels deep, pruned at the price chosen on three folds."""

    name = "decision_tree"

    def __init__(self, depth: int = 30, folds: int = 3):
        self.depth, self.folds = depth, folds

    def fit(self, train: DataFrame) -> "TreeClassifier":
        w0, w1, _ = balanced_weights(train)
        depth, edges = self.depth, bin_edges(train)
        fold = F.pmod(F.xxhash64("features", "label"), F.lit(self.folds))
        summaries = [summarize(train.filter(fold == k), edges) for k in range(self.folds)]
        grown = in_tasks(train.sparkSession, summaries, 1, lambda parts, _: {"tree": pickle.dumps(pruned_tree(parts, (w0, w1), depth))}, "tree binary")
        self.tree = pickle.loads(bytes(grown.first()["tree"]))
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        return scored_by(self.tree, rows)


class ForestClassifier(Classifier):
    """Class-weighted random forest: bootstrap samples, the square root of the features tried per split."""

    name = "random_forest"

    def __init__(self, trees: int = 100, depth: int = 16):
        self.trees, self.depth = trees, depth

    def fit(self, train: DataFrame) -> "ForestClassifier":
        w0, w1, _ = balanced_weights(train)
        self.forest = grow_forest(train, (w0, w1), self.trees, self.depth, SEED)
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        return scored_by(self.forest, rows)


class BoostedClassifier(Classifier):
    """Gradient-boosted trees, grown on counts of the training rows per combination of feature bins."""

    def __init__(self, name: str, params: Boosting, weights: str | None = None):
        self.name, self.params, self.weights = name, params, weights
        self.trees: Trees | None = None

    def fit(self, train: DataFrame) -> "BoostedClassifier":
        params = self.params
        if self.weights is not None:
            w0, w1, pos = balanced_weights(train)
            params = replace(params, weights=(1.0, pos) if self.weights == "pos_weight" else (w0, w1))
        summary = summarize(train, bin_edges(train))
        grown = grow_all(train.sparkSession, [summary], [(0, params)], lambda _, trees: {"model": trees.to_bytes()}, "model binary")
        self.trees = Trees.from_bytes(bytes(grown.first()["model"]))
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        return scored_by(self.trees, rows)

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        spark.createDataFrame([(self.name, bytearray(self.trees.to_bytes()))], "name string, model binary").coalesce(1).write.mode(
            "overwrite").parquet(path)


def gbt(trees: int = 100, learning_rate: float = 0.1, depth: int = 3, subsample: float = 1.0,
        weights: str | None = None, name: str = "gbt") -> BoostedClassifier:
    return BoostedClassifier(name, Boosting(trees, learning_rate, depth, subsample), weights)


# Three weighted boosting presets: (trees, learning rate, depth, subsample, weighting).
WEIGHTED_GBT_PRESETS = {
    "preset_a": (100, 0.1, 6, 1.0, "pos_weight"),
    "preset_b": (100, 0.05, 5, 0.8, "balanced_weight"),
    "preset_c": (100, 0.03, 6, 1.0, "balanced_weight"),
}


def weighted_gbt(preset: str) -> BoostedClassifier:
    trees, lr, depth, sub, weights = WEIGHTED_GBT_PRESETS[preset]
    return gbt(trees, lr, depth, sub, weights, name=f"weighted_gbt_{preset}")


class MLPClassifier(Classifier):
    """Two hidden layers of 50 and 25 units and a softmax output of two classes."""

    name = "mlp"

    def fit(self, train: DataFrame) -> "MLPClassifier":
        self.network = train_network(train, (50, 25), SEED)
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        return scored_by(self.network, rows)


class LDAClassifier(Classifier):
    """Linear discriminant: class means, pooled covariance (pseudo-inverse), training priors."""

    name = "lda"

    def fit(self, train: DataFrame) -> "LDAClassifier":
        width = int(train.select(F.size("features")).first()[0])

        def moments(batches):
            for pdf in batches:
                for lab, part in pdf.groupby("label"):
                    x = np.vstack(part["features"].to_numpy()).astype(float)
                    yield pd.DataFrame({"label": [int(lab)], "n": [len(x)], "s": [x.sum(axis=0).tolist()],
                                        "g": [(x.T @ x).ravel().tolist()]})

        parts = train.select("label", "features").mapInPandas(
            moments, "label int, n long, s array<double>, g array<double>")
        sums = parts.select("label", "n", array_to_vector("s").alias("s"), array_to_vector("g").alias("g")).groupBy(
            "label").agg(F.sum("n").alias("n"), Summarizer.sum(F.col("s")).alias("s"),
                         Summarizer.sum(F.col("g")).alias("g")).collect()
        stats = {r["label"]: r for r in sums}
        n = {c: int(stats[c]["n"]) if c in stats else 0 for c in (0, 1)}
        total = n[0] + n[1]
        scatter = np.zeros((width, width))
        means = {}
        for c in (0, 1):
            if not n[c]:
                means[c] = np.zeros(width)
                continue
            s = stats[c]["s"].toArray()
            g = stats[c]["g"].toArray().reshape(width, width)
            means[c] = s / n[c]
            scatter += g - n[c] * np.outer(means[c], means[c])
        cov = scatter / max(total - 2, 1)
        inv = np.linalg.pinv(cov)
        mu0, mu1 = means[0], means[1]
        self.coef = (inv @ (mu1 - mu0)).tolist()
        prior = math.log(n[1] / n[0]) if n[0] and n[1] else 0.0
        self.intercept = float(-0.5 * mu1 @ inv @ mu1 + 0.5 * mu0 @ inv @ mu0 + prior)
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        z = dot(F.col("features"), self.coef) + F.lit(self.intercept)
        return rows.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


class RBFSVMClassifier(Classifier):
    """Gaussian-kernel SVM through random Fourier features.

    The kernel exp(-gamma |x - y|^2) is approximated by the inner product of
    ``sqrt(2/D) cos(W x + b)`` with W ~ N(0, 2 gamma) and b ~ U(0, 2 pi)
    (Rahimi and Recht). A class-weighted linear SVM is fitted on those
    features, and a logistic fit of the label on its margin (Platt scaling)
    turns margins into probabilities. gamma defaults to 1 / (d * variance).
    """

    name = "svm"

    def __init__(self, components: int = 300, reg: float = 1e-3, seed: int = SEED):
        self.components, self.reg, self.seed = components, reg, seed

    def _map(self, rows: DataFrame) -> DataFrame:
        w, b = self.w, self.b
        scale = math.sqrt(2.0 / self.components)

        @F.pandas_udf("array<double>")
        def fourier(x: pd.Series) -> pd.Series:
            m = np.vstack(x.to_numpy()).astype(float) if len(x) else np.zeros((0, w.shape[1]))
            z = scale * np.cos(m @ w.T + b)
            return pd.Series(list(z))

        return rows.withColumn("_rff", array_to_vector(fourier(F.col("features"))))

    def fit(self, train: DataFrame) -> "RBFSVMClassifier":
        stats = train.select(F.size("features").alias("d"), F.explode("features").alias("v")).agg(
            F.first("d").alias("d"), F.var_pop("v").alias("var")).first()
        d, var = int(stats["d"]), float(stats["var"] or 1.0)
        gamma = 1.0 / (d * var) if var > 0 else 1.0
        rng = np.random.default_rng(self.seed)
        self.w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(self.components, d))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=self.components)
        w0, w1, _ = balanced_weights(train)
        mapped = self._map(_weighted(for_iterations(train), w0, w1)).withColumn("label", F.col("label").cast("double"))
        self.svm = LinearSVC(featuresCol="_rff", labelCol="label", weightCol="w", regParam=self.reg,
                             maxIter=200, standardization=False).fit(mapped)
        margins = self.svm.setRawPredictionCol("_raw").setPredictionCol("_pred").transform(mapped).select(
            "label", array_to_vector(F.array(vector_to_array(F.col("_raw"))[1])).alias("_m"))
        self.platt = LogisticRegression(featuresCol="_m", labelCol="label", regParam=0.0,
                                        standardization=False).fit(margins)
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        raw = self.svm.setRawPredictionCol("_raw").setPredictionCol("_pred").transform(self._map(rows))
        margin = vector_to_array(F.col("_raw"))[1]
        a = float(self.platt.coefficients[0])
        c = float(self.platt.intercept)
        return raw.withColumn(
            "probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * margin + F.lit(c))))).drop(
            "_rff", "_raw", "_pred")


class KNNClassifier(Classifier):
    """Share of label 1 among the k nearest training rows (ties by distance, then key)."""

    name = "knn"

    def __init__(self, k: int = 5):
        self.k = k

    def fit(self, train: DataFrame) -> "KNNClassifier":
        self.train = train.select("LLAVE_NINIO", "label", "features")
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        nn = neighbours_of_rows(rows, self.train, self.k)
        vote = nn.groupBy("q_key").agg((F.sum("label") / F.count(F.lit(1))).cast("double").alias("probability"))
        return rows.join(vote.withColumnRenamed("q_key", "LLAVE_NINIO"), "LLAVE_NINIO", "left")


def make(name: str) -> Classifier:
    """A fresh classifier by tournament name."""
    if name.startswith("weighted_gbt_"):
        return weighted_gbt(name[len("weighted_gbt_"):])
    factories = {
        "logistic": LogisticClassifier, "lda": LDAClassifier, "svm": RBFSVMClassifier, "knn": KNNClassifier,
        "gaussian_nb": gaussian_nb, "decision_tree": TreeClassifier, "random_forest": ForestClassifier,
        "gbt": gbt, "mlp": MLPClassifier,
    }
    return factories[name]()


ENTRANTS = ("logistic", "lda", "svm", "knn", "gaussian_nb", "decision_tree", "random_forest", "gbt",
            "weighted_gbt_preset_a", "weighted_gbt_preset_b", "weighted_gbt_preset_c", "mlp")


def save_bundle(spark, model: BoostedClassifier, encoder_json: str, metadata: dict, path: str) -> None:
    """Model, feature encoder and metadata side by side under ``path``."""
    model.save(f"{path}/model")
    write_text(spark, f"{path}/encoder.json", encoder_json)
    write_text(spark, f"{path}/metadata.json", json.dumps(metadata, ensure_ascii=False, sort_keys=True))


def write_text(spark, path: str, text: str) -> None:
    """A small text document (JSON metadata) as one UTF-8 file in a Spark output folder."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def load_gbt(spark, path: str) -> BoostedClassifier:
    saved = spark.read.parquet(f"{path}/model").first()
    model = BoostedClassifier(saved["name"], Boosting())
    model.trees = Trees.from_bytes(bytes(saved["model"]))
    return model
