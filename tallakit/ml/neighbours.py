"""Exact k-nearest neighbours by Euclidean distance, over an index of boxes.

Splits chosen from a sample cut the feature space into leaves; categories are features like others, so
leaves also separate combinations of categories. The index holds the bounds of all reference rows of every
leaf. A query is compared with its own leaf first. The distance of its k-th neighbour there is the most
that a closer one may have, so of the other leaves only those whose box is no farther are compared too.

Identical reference vectors are interchangeable except for the key that breaks ties, so only the ``k``
smallest keys of every distinct vector are kept: a vector that a third of the rows share costs no more
than others. Ties are broken by (distance, reference key), so results depend on the rows alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallakit.session import ensure_checkpoint_dir

SALTS = 64
#: Reference rows that a leaf should hold and that are compared at once, and queries compared at once.
LEAF, BLOCK, QUERIES = 4096, 4096, 512
#: Rows from which the splits are chosen, and the fewest of them that are split: a bound on the index.
SAMPLE, LEAST = 100_000, 16


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salts: int = SALTS) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, split over ``salts`` sub-groups first."""
    salt = (F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % F.lit(salts)).alias("_salt")
    salted = df.select("*", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    partial = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return partial.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k).drop("_r")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class BoxIndex:
    """Binary splits down to leaves, with the bounds and the number of the rows in every leaf."""

    def __init__(self, sample: np.ndarray, rows: int, leaf_rows: int):
        self.splits: list[tuple[int, float, int, int]] = []  # feature, last value on the left, children
        self.leaves = 0
        self.root = self._split(sample, rows / max(len(sample), 1), leaf_rows)
        self.low = np.full((self.leaves, sample.shape[1]), np.inf)
        self.high = np.full((self.leaves, sample.shape[1]), -np.inf)
        self.rows = np.zeros(self.leaves, np.int64)

    def _split(self, sample: np.ndarray, share: float, leaf_rows: int) -> int:
        """The number of the split that divides these rows, or ``-1 - leaf``."""
        if len(sample) >= LEAST and len(sample) * share > leaf_rows:
            feature = int(sample.var(axis=0).argmax())
            values = np.unique(sample[:, feature])
            if len(values) > 1:
                middle = min(float(np.median(sample[:, feature])), float(values[-2]))
                left = sample[:, feature] <= middle
                number = len(self.splits)
                self.splits.append((feature, middle, 0, 0))
                self.splits[number] = (feature, middle, self._split(sample[left], share, leaf_rows),
                                       self._split(sample[~left], share, leaf_rows))
                return number
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf, pending = np.empty(len(points), np.int64), [(self.root, np.arange(len(points)))]
        while pending:
            number, rows = pending.pop()
            if number < 0:
                leaf[rows] = -1 - number
            else:
                feature, middle, left, right = self.splits[number]
                below = points[rows, feature] <= middle
                pending += [(left, rows[below]), (right, rows[~below])]
        return leaf

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Points x leaves: no row of the leaf is closer than this."""
        total = np.zeros((len(points), self.leaves))
        for k in range(points.shape[1]):
            x = points[:, k, None]
            total += np.maximum(np.maximum(self.low[None, :, k] - x, x - self.high[None, :, k]), 0) ** 2
        return np.sqrt(total)


def box_index(reference: DataFrame, width: int, count: int, leaf_rows: int) -> BoxIndex:
    """Splits from a sample; bounds and counts from all rows. Reads the columns ``ref_key`` and ``v``."""
    spread = F.xxhash64("ref_key", "v") / 2.0**64 + 0.5
    sample = reference.where(spread < SAMPLE / max(count, 1)).orderBy("ref_key", "v").select("v").toArrow()["v"].combine_chunks()
    index = BoxIndex(matrix(sample, width), count, leaf_rows)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(0), width)
            leaf = index.leaf_of(points)
            for number in np.unique(leaf).tolist():
                own = points[leaf == number]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(width, number)), pa.array(np.arange(width)), pa.array(own.min(0)), pa.array(own.max(0)),
                    pa.array(np.full(width, len(own)))], ["leaf", "feature", "low", "high", "n"])

    found = reference.select("v").mapInArrow(bounds, "leaf bigint, feature bigint, low double, high double, n bigint")
    for r in found.groupBy("leaf", "feature").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).collect():
        index.low[r.leaf, r.feature], index.high[r.leaf, r.feature], index.rows[r.leaf] = r.low, r.high, r.n
    return index


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``leaf, block`` and a list ``name`` of the rows of a leaf in blocks of about ``size``."""
    counts = rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).alias("_blocks"))
    dealt = rows.join(F.broadcast(counts), "leaf").withColumn("block", F.pmod(F.xxhash64(*rows.columns), "_blocks"))
    columns = [c for c in rows.columns if c != "leaf"]
    return dealt.groupBy("leaf", "block").agg(F.collect_list(F.struct(*columns)).alias(name))


def _closest(points: np.ndarray, others: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, reference, distance) of the first ``k`` references of every query, by distance and key."""
    squares = (points * points).sum(1)[:, None] + (others * others).sum(1)[None] - 2 * points @ others.T
    if len(others) > k:  # rounding can't move a neighbour by more than the slack
        slack = 1e-9 * (1 + np.abs(squares).max())
        i, j = np.nonzero(squares <= np.partition(squares, k - 1, axis=1)[:, k - 1, None] + slack)
    else:
        i, j = (x.ravel() for x in np.indices(squares.shape))
    exact = np.zeros(len(i))
    for feature in range(points.shape[1]):
        exact += (points[i, feature] - others[j, feature]) ** 2
    exact = np.sqrt(exact)
    order = np.lexsort((keys[j], exact, i))
    i, j, exact = i[order], j[order], exact[order]
    first = np.searchsorted(i, i)
    keep = np.arange(len(i)) - first < k
    return i[keep], j[keep], exact[keep]


def _compared(queries: DataFrame, leaves: DataFrame, width: int, k: int, carried: Sequence) -> DataFrame:
    """``q_key, ref_key, distance`` and carried columns: the nearest rows in each leaf that a query visits."""
    last = F.broadcast(leaves.groupBy("leaf").agg(F.max("block").alias("_last")))
    asked = _blocks(queries, QUERIES, "asked").drop("block").join(last, "leaf")
    pairs = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "_last"))).join(leaves, ["leaf", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                asked, held = batch.column(0)[n].values, batch.column(1)[n].values
                keys = held.field("ref_key")
                i, j, distance = _closest(matrix(asked.field("v"), width), matrix(held.field("v"), width),
                                          np.array(keys.to_pylist(), dtype=str), k)
                j = pa.array(j)
                yield pa.RecordBatch.from_arrays(
                    [asked.field("q_key").take(pa.array(i)), keys.take(j), pa.array(distance), *[held.field(f.name).take(j) for f in carried]],
                    ["q_key", "ref_key", "distance", *[f.name for f in carried]])

    schema = ", ".join(["q_key string, ref_key string, distance double", *[f"`{f.name}` {f.dataType.simpleString()}" for f in carried]])
    return pairs.select("asked", "held").mapInArrow(run, schema)


def neighbours_of_rows(query: DataFrame, reference: DataFrame, k: int, *, key: str = "LLAVE_NINIO",
                       features: str = "features", carry: Sequence[str] = ("label",), exclude_self: bool = False,
                       leaf_rows: int | None = None, probes: int | None = None) -> DataFrame:
    """Per query row (by its unique ``key``): its ``k`` nearest reference rows, ranked 1..k.

    Returns ``q_key, nn_rank, ref_key, distance`` and the reference's ``carry`` columns. With
    ``exclude_self`` a reference row with the query's own key is skipped. With ``probes`` the search is
    approximate: a query is only compared with that many leaves, the nearest ones, or more if those hold
    fewer than ``k`` rows. Without reference rows nothing is returned.
    """
    ensure_checkpoint_dir(query.sparkSession)
    wanted = k + exclude_self
    held = reference.select(F.col(features).alias("v"), F.col(key).cast("string").alias("ref_key"), *carry)
    held = top_k_per_group(held, ["v"], [F.col("ref_key")], wanted).checkpoint(eager=True)
    count, width = held.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if count and not width:
        raise ValueError("nearest-neighbour search needs at least one feature")
    width = width or query.agg(F.max(F.size(features))).first()[0] or 1
    index = box_index(held, width, count, leaf_rows or LEAF)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(index.leaf_of(matrix(batch.column("v"), width))))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(place, rows.withColumn("leaf", F.lit(0).cast("long")).schema)

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per query and leaf that it still has to be compared with."""
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                away = index.distances(matrix(part.column("v"), width))
                if probes:
                    order = np.argsort(away, axis=1, kind="stable")
                    before = np.cumsum(index.rows[order], axis=1) - index.rows[order]
                    ranked = (np.arange(index.leaves)[None] < probes) | (before < wanted)
                    reached = np.zeros_like(ranked)
                    np.put_along_axis(reached, order, ranked, axis=1)
                else:
                    reached = away <= part.column("radius").to_numpy(zero_copy_only=False)[:, None] * (1 + 1e-9) + 1e-9
                    reached[np.arange(part.num_rows), part.column("leaf").to_numpy()] = False
                i, leaf = np.nonzero(reached)
                yield pa.RecordBatch.from_arrays([part.column("q_key").take(pa.array(i)), part.column("v").take(pa.array(i)), pa.array(leaf)],
                                                 ["q_key", "v", "leaf"])

    carried = [held.schema[c] for c in carry]
    leaves = _blocks(placed(held), BLOCK, "held").checkpoint(eager=True)
    asked = query.select(F.col(key).cast("string").alias("q_key"), F.col(features).alias("v"))
    if probes:
        found = _compared(asked.mapInArrow(visited, "q_key string, v array<double>, leaf bigint"), leaves, width, wanted, carried)
    else:
        asked = placed(asked)
        found = _compared(asked, leaves, width, wanted, carried)
        if index.leaves > 1:
            near = found.checkpoint(eager=True)
            kth = _kth_distance(near, wanted)
            radius = F.coalesce("_radius", F.lit(float("inf")))
            still = asked.join(kth, "q_key", "left").select("q_key", "v", "leaf", radius.alias("radius"))
            found = near.unionByName(_compared(still.mapInArrow(visited, "q_key string, v array<double>, leaf bigint"), leaves, width, wanted, carried))
    if exclude_self:
        found = found.filter(F.col("ref_key") != F.col("q_key"))
    order = Window.partitionBy("q_key").orderBy("distance", "ref_key")
    ranked = found.withColumn("nn_rank", F.row_number().over(order)).filter(F.col("nn_rank") <= k)
    return ranked.select("q_key", "nn_rank", "ref_key", "distance", *carry)


def _kth_distance(found: DataFrame, k: int) -> DataFrame:
    """``q_key, _radius`` of the queries that have ``k`` neighbours already."""
    order = Window.partitionBy("q_key").orderBy("distance", "ref_key")
    return found.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == k).select("q_key", F.col("distance").alias("_radius"))
