"""Gradient-boosted trees grown on a summary of the training rows.

Trees only see which bin a feature value falls in, so rows with equal bins can't be told apart: their
margins stay equal from tree to tree. Spark therefore counts the rows of each label per combination of
bins, over all training rows, and a model is grown on those counts. The summary has at most ``CELLS``
combinations; beyond that, a fixed pseudo-random share of them is used. Its size does not follow the
number of rows, so many models can be grown at once, each in a task of its own.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 64
CELLS = 200_000


@dataclass(frozen=True)
class Boosting:
    """Parameters of one boosted model; ``weights`` multiply the rows of label 0 and 1."""

    trees: int = 100
    rate: float = 0.1
    depth: int = 3
    subsample: float = 1.0
    weights: tuple[float, float] = (1.0, 1.0)


@dataclass
class Summary:
    """Training rows counted per combination of bins: ``bins`` (cells x features), rows of label 0 and 1."""

    edges: list[np.ndarray]
    bins: np.ndarray
    counts: np.ndarray


def bin_edges(train: DataFrame, features: str = "features") -> list[np.ndarray]:
    """Per feature, up to ``BINS - 1`` cut points halfway between its quantiles."""
    width = train.select(F.max(F.size(features))).first()[0] or 0
    shares = F.array(*[F.lit(k / (BINS - 2)) for k in range(BINS - 1)])
    found = train.agg(*[F.percentile_approx(F.col(features)[i], shares, 10_000).alias(f"q{i}") for i in range(width)]).first() if width else ()
    levels = [np.unique(np.array(q or [0.0], float)) for q in found]
    return [(v[1:] + v[:-1]) / 2 for v in levels]


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value: how many cut points of its feature lie below it."""
    found = np.empty(values.shape, np.uint8)
    for k, cuts in enumerate(edges):
        found[:, k] = np.searchsorted(cuts, values[:, k], side="left")
    return found


def count_cells(rows: DataFrame, edges: list[np.ndarray], features: str = "features") -> DataFrame:
    """``cell, n0, n1``: labelled rows per combination of bins, which ``cell`` holds a byte per feature."""
    width = len(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            cells = np.ascontiguousarray(binned(values, edges)).view(f"V{width}").ravel()
            kinds, at = np.unique(cells, return_inverse=True)
            label = batch.column(1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in kinds], pa.binary()),
                                              *[pa.array(np.bincount(at[label == y], minlength=len(kinds))) for y in (0, 1)]], ["cell", "n0", "n1"])

    counted = rows.select(features, F.col("label").cast("int")).where("label IS NOT NULL").mapInArrow(run, "cell binary, n0 bigint, n1 bigint")
    return counted.groupBy("cell").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def summarize(rows: DataFrame, edges: list[np.ndarray], features: str = "features") -> Summary:
    """Count labelled rows per combination of bins."""
    width = len(edges)
    if not width:
        return Summary(edges, np.empty((0, 0), np.uint8), np.empty((0, 2)))
    cells = count_cells(rows, edges, features).persist()
    number = cells.count()
    share = F.xxhash64("cell") / 2.0**64 + 0.5 < CELLS / max(number, 1)
    found = (cells.where(share) if number > CELLS else cells).toArrow().sort_by("cell")
    cells.unpersist()
    bins = np.frombuffer(b"".join(found["cell"].to_pylist()), np.uint8).reshape(-1, width)
    return Summary(edges, bins, np.column_stack([found["n0"].to_numpy(), found["n1"].to_numpy()]).astype(float))


@dataclass
class Trees:
    """Full binary trees: per inner node a feature and the last bin that goes left, per leaf a step of the margin."""

    edges: list[np.ndarray]
    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def margins(self, bins: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(bins), self.start), np.arange(len(bins))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(bins), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return total

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(binned(values, self.edges))))

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez_compressed(file, start=self.start, feature=self.feature, cut=self.cut, value=self.value,
                            sizes=[len(e) for e in self.edges], edges=np.concatenate([*self.edges, np.empty(0)]))
        return file.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> "Trees":
        with np.load(io.BytesIO(data)) as saved:
            edges = np.split(saved["edges"], np.cumsum(saved["sizes"]).astype(int))[:-1]
            return Trees(edges, float(saved["start"]), saved["feature"], saved["cut"], saved["value"])


def sums_up_to(sums: np.ndarray, of_bin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node and bin, the sum over the feature's bins up to it; and per node, the sum over all of them."""
    total = sums[:, :sizes[0]].sum(1, keepdims=True)
    return sums.cumsum(1) - total * of_bin, total


def grow(summary: Summary, params: Boosting, seed: int = 42) -> Trees:
    """Boost trees on log loss: splits by least squares on the residuals, leaves by one Newton step."""
    bins, rng = summary.bins, np.random.default_rng(seed)
    (cells, width), inner = bins.shape, (1 << params.depth) - 1
    rows = summary.counts * params.weights
    share = min(max(rows[:, 1].sum() / max(rows.sum(), 1e-12), 1e-6), 1 - 1e-6)
    model = Trees(summary.edges, float(np.log(share / (1 - share))), np.zeros((params.trees, inner), np.int16),
                  np.full((params.trees, inner), 255, np.uint8), np.zeros((params.trees, inner + 1)))
    # the bins of all features side by side, as every node has one row of them
    sizes = np.array([len(cuts) + 1 for cuts in summary.edges], np.int64)
    offset, of_bin = np.cumsum(sizes) - sizes, np.repeat(np.arange(width), sizes)
    margin, place = np.full(cells, model.start), bins + offset
    for tree in range(params.trees if cells else 0):
        if params.subsample < 1:
            rows = rng.binomial(summary.counts.astype(np.int64), params.subsample) * np.array(params.weights)
        weight = rows.sum(1)
        chance = 1 / (1 + np.exp(-margin))
        residual, curve = rows[:, 1] - weight * chance, weight * chance * (1 - chance)
        node = np.zeros(cells, np.int64)
        for level in range(params.depth):
            nodes, first = 1 << level, (1 << level) - 1
            at = ((node - first)[:, None] * len(of_bin) + place).ravel()
            (left_r, all_r), (left_w, all_w) = (sums_up_to(np.bincount(at, np.repeat(x, width), nodes * len(of_bin)).reshape(nodes, -1), of_bin, sizes)
                                                for x in (residual, weight))
            right_r, right_w, least = all_r - left_r, all_w - left_w, 1e-7 * all_w
            possible = (left_w > least) & (right_w > least)
            gain = np.zeros(left_r.shape)
            np.divide(left_r**2, left_w, out=gain, where=possible)
            gain += np.divide(right_r**2, right_w, out=np.zeros(gain.shape), where=possible)
            best = gain.argmax(1)
            split = gain[np.arange(nodes), best] > (all_r**2 / np.maximum(all_w, 1e-9))[:, 0] + 1e-9
            here = slice(first, first + nodes)
            model.feature[tree, here] = of_bin[best]
            model.cut[tree, here] = np.where(split, best - offset[of_bin[best]], 255)  # no split: all rows go left
            node = 2 * node + 1 + (bins[np.arange(cells), model.feature[tree][node]] > model.cut[tree][node])
        leaf = node - inner
        step, slope = np.bincount(leaf, residual, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.value[tree] = params.rate * np.where(slope > 1e-12, step / np.maximum(slope, 1e-12), 0)
        margin += model.value[tree][leaf]
    return model


def in_tasks(spark: SparkSession, shared, count: int, body: Callable[[Any, int], dict], schema: str) -> DataFrame:
    """A row per number below ``count``: ``body(shared, number)``, each in a task of its own."""
    sent = spark.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist([body(sent.value, number)])

    return spark.range(0, count, 1, count).mapInArrow(run, schema)


def grow_all(spark: SparkSession, summaries: Sequence[Summary], wanted: Sequence[tuple[int, Boosting]], finish, schema: str) -> DataFrame:
    """Grow one model per task: ``wanted`` pairs the number of a summary with parameters.

    Returns a row per model, ``finish(number in wanted, trees)``.
    """
    def body(shared: list[Summary], number: int) -> dict:
        source, params = wanted[number]
        return finish(number, grow(shared[source], params))

    return in_tasks(spark, list(summaries), len(wanted), body, schema)
