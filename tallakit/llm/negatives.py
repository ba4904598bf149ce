"""Hard negatives: rows of another label that are similar to an anchor, but not too similar.

The search runs over a multiway hyperplane tree. Every inner node has a few split points; a row belongs
to the nearest one, and the node keeps, for each pair of split point and sibling subtree, the least and
greatest distance between them. A window of inner products is an annulus around the anchor: all rows are
lifted by one coordinate to equal length, where the distance falls as the inner product grows. A subtree
is left out as soon as its distances to one sibling's split point rule the annulus out. Leaves are
compared in full, so results are exact.

An anchor first looks through its own leaf. What it finds there narrows its window for the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallakit.llm.common import stored
from tallakit.llm.topk import integers, product

#: Split points of a node, rows that a leaf should hold, and rows of a block that is compared at once.
FAN, LEAF, BLOCK = 16, 4096, 4096
#: Anchors compared at once.
ANCHORS = 512
#: Rows from which split points are chosen; all rows are indexed. Bounds the tree, which tasks receive whole.
SAMPLE = 20_000
#: A node is split only if this many rows of the sample reach it.
LEAST = 8 * FAN
#: Longer vectors have scores that don't fit into 64 bits when compared as percentages.
LONGEST = 2.0**56
EVERY = np.iinfo(np.int64).max // 4


class Node:
    """Split points with, per pair, the distance range from one point to the other's subtree."""

    def __init__(self, points: np.ndarray, children: list[int]):
        self.points = points
        #: Per split point: the number of a node, or ``-1 - leaf``.
        self.children = children
        self.low = np.full((len(points), len(points)), np.inf)
        self.high = np.full((len(points), len(points)), -np.inf)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """The hyperplane tree over vectors of squared length up to ``longest``."""

    def __init__(self, sample: np.ndarray, rows: int, longest: float):
        self.longest, self.nodes, self.leaves = longest, [], 0
        self._split(self.lifted(sample), max(rows / max(len(sample), 1), 1.0), np.random.default_rng(7))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float64)
        rest = np.maximum(self.longest - (vectors * vectors).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _split(self, sample: np.ndarray, share: float, rng: np.random.Generator) -> int:
        """Add the subtree of these sample rows; ``share`` rows stand behind each of them."""
        number = len(self.nodes)
        picks = sample[rng.permutation(len(sample))[:3 * FAN]]
        points = picks[:1]
        while 0 < len(points) < FAN:  # the candidate farthest from those chosen
            away = distances(picks, points).min(1)
            if away.max() <= 1e-6 * self.longest**0.5:
                break
            points = np.vstack([points, picks[away.argmax()]])
        if not len(points):
            points = np.zeros((1, sample.shape[1]))
        node = Node(points, [])
        self.nodes.append(node)
        nearest = distances(sample, points).argmin(1) if len(sample) else np.empty(0, int)
        for k in range(len(points)):
            own = sample[nearest == k]
            if len(points) > 1 and len(own) >= LEAST and len(own) * share > LEAF:
                node.children.append(self._split(own, share, rng))
            else:
                self.leaves += 1
                node.children.append(-self.leaves)
        return number

    def leaf_of(self, vectors: np.ndarray, visit=None) -> np.ndarray:
        """The leaf of every vector. ``visit(node number, distances to its points, choice)`` sees the way down."""
        vectors, leaf = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            number, rows = open_nodes.pop()
            node = self.nodes[number]
            away = distances(vectors[rows], node.points)
            choice = away.argmin(1)
            if visit:
                visit(number, away, choice)
            for k, child in enumerate(node.children):
                here = rows[choice == k]
                if child < 0:
                    leaf[here] = -1 - child
                elif len(here):
                    open_nodes.append((child, here))
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Anchors x leaves: may the leaf hold a row whose score lies in one of the anchor's windows?"""
        anchors = anchors.astype(np.float64)
        squares = (anchors * anchors).sum(1)[:, None] + self.longest
        near, far = (np.sqrt(np.maximum(squares - 2.0 * x, 0)) for x in (high, low))
        slack = 1e-6 * self.longest**0.5
        lifted = np.column_stack([anchors, np.zeros(len(anchors))])
        found = np.zeros((len(anchors), self.leaves), bool)
        open_nodes = [(0, np.arange(len(anchors)))]
        while open_nodes:
            number, rows = open_nodes.pop()
            node = self.nodes[number]
            away = distances(lifted[rows], node.points)[:, None, :]
            # by the triangle inequality, rows in the annulus are between these distances from a split point
            least = np.maximum(away - far[rows][:, :, None], near[rows][:, :, None] - away) - slack
            most = away + far[rows][:, :, None] + slack
            for k, child in enumerate(node.children):
                fits = (least <= node.high[:, k]) & (most >= node.low[:, k])
                here = rows[(fits.all(2) & (low <= high)[rows]).any(1)]
                if child < 0:
                    found[here, -1 - child] = True
                elif len(here):
                    open_nodes.append((child, here))
        return found


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fitted(rows: DataFrame, count: int, longest: float, width: int) -> Tree:
    """A tree whose split points come from a sample and whose distance ranges cover all ``rows``."""
    spread = F.xxhash64("id", F.lit(1)) / 2.0**64 + 0.5
    sample = rows.where(spread < min(1.0, SAMPLE / max(count, 1))).orderBy("id").select("v").toArrow()["v"].combine_chunks()
    tree = Tree(matrix(sample, width), count, longest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = [(node.low.copy(), node.high.copy()) for node in tree.nodes]

        def visit(number: int, away: np.ndarray, choice: np.ndarray) -> None:
            low, high = ranges[number]
            for k in np.unique(choice).tolist():
                own = away[choice == k]
                low[:, k], high[:, k] = np.minimum(low[:, k], own.min(0)), np.maximum(high[:, k], own.max(0))

        for batch in batches:
            tree.leaf_of(matrix(batch.column(0), width), visit)
        for number, (low, high) in enumerate(ranges):
            point, child = np.nonzero(low <= high)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(point), number)), pa.array(point), pa.array(child),
                                              pa.array(low[point, child]), pa.array(high[point, child])], ["node", "point", "child", "low", "high"])

    ranges = rows.select("v").mapInArrow(run, "node bigint, point bigint, child bigint, low double, high double")
    for r in ranges.groupBy("node", "point", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.nodes[r.node].low[r.point, r.child], tree.nodes[r.node].high[r.point, r.child] = r.low, r.high
    return tree


def packed(rows: DataFrame, size: int, width: int, *extra: str) -> DataFrame:
    """``leaf, block, ids, labels, vectors`` and ``extra``: the rows of a leaf in blocks of about ``size``.

    Numbers are packed as bytes; ``extra`` columns are arrays of whole numbers, equally long in all rows.
    """
    counts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).alias("blocks"))
    dealt = rows.join(F.broadcast(counts), "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    lists = dealt.groupBy("leaf", "block").agg(F.collect_list(F.struct("id", "label", "v", *extra)).alias("rows"))
    names = ["leaf", "block", "ids", "labels", "vectors", *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, labels, *lists = batch.column(2)[k].values.flatten()
                columns = [ids, labels, *[x.flatten() for x in lists]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), batch.column(1).slice(k, 1),
                                                  *[pa.array([c.to_numpy(zero_copy_only=False).astype("<i8").tobytes()]) for c in columns]], names)

    return lists.mapInArrow(run, "leaf bigint, block bigint, " + ", ".join(f"{n} binary" for n in names[2:]))


def unpacked(row: dict, width: int) -> tuple[np.ndarray, ...]:
    ids, labels, vectors = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels", "vectors"))
    return ids, labels, vectors.reshape(-1, width)


def best(anchors: DataFrame, leaves: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, slot, id, score``: the first ``k`` rows of every window in each pair of blocks."""
    counts = F.broadcast(leaves.groupBy("leaf").agg(F.max("block").alias("last")))
    sides = [anchors.select("leaf", *[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors", "low", "high")]), leaves]
    pairs = sides[0].join(counts, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).join(
        sides[1], ["leaf", "block"]).drop("leaf", "block", "last")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                own_ids, own_labels, own = unpacked({c: row[f"a_{c}"] for c in ("ids", "labels", "vectors")}, width)
                low, high = (np.frombuffer(row[f"a_{c}"], "<i8").reshape(len(own_ids), -1) for c in ("low", "high"))
                ids, labels, vectors = unpacked(row, width)
                scores = product(own, vectors)
                found = []
                for i in range(len(own_ids)):
                    allowed = np.flatnonzero(((labels == own_labels[i]) == same_label) & (ids != own_ids[i]))
                    here = scores[i][allowed]
                    for slot in range(low.shape[1]):
                        fit = np.flatnonzero((here >= low[i, slot]) & (here <= high[i, slot]))
                        if len(fit) > k:
                            fit = fit[here[fit] >= np.partition(here[fit], len(fit) - k)[len(fit) - k]]
                        fit = fit[np.lexsort((ids[allowed[fit]], -here[fit]))][:k]
                        found.append((np.full(len(fit), own_ids[i]), np.full(len(fit), slot), ids[allowed[fit]], here[fit]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor_id", "slot", "id", "score"])

    return pairs.mapInArrow(run, "anchor_id bigint, slot bigint, id bigint, score bigint")


def search(tree: Tree, anchors: DataFrame, leaves: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, slot, rank, id, score``: the first ``k`` rows of each of the anchors' windows ``low`` to ``high``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = stored(ranked(best(packed(anchors, ANCHORS, width, "low", "high"), leaves, width, same_label, k)), "own-leaf")
    # a window that is full already needs only what scores as high as its last row
    full = near.where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("full"))
    narrowed = F.transform("low", lambda low, slot: F.greatest(low, F.coalesce(F.element_at("full", slot.cast("long")), low)))
    open_windows = anchors.join(full.withColumnRenamed("anchor_id", "id"), "id", "left").select(
        "id", "label", "v", "leaf", F.when(F.col("full").isNull(), F.col("low")).otherwise(narrowed).alias("low"), "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHORS):
                part = batch.slice(start, ANCHORS)
                low, high = (part.column(c).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1) for c in ("low", "high"))
                reached = tree.reached(matrix(part.column("v"), width), low, high)
                reached[np.arange(part.num_rows), part.column("leaf").to_numpy()] = False
                for leaf in np.flatnonzero(reached.any(0)).tolist():
                    rows = part.take(pa.array(np.flatnonzero(reached[:, leaf])))
                    yield rows.set_column(rows.schema.get_field_index("leaf"), "leaf", pa.array(np.full(rows.num_rows, leaf)))

    visits = open_windows.mapInArrow(run, open_windows.schema)
    far = best(packed(visits, ANCHORS, width, "low", "high"), leaves, width, same_label, k)
    return stored(ranked(near.drop("rank").unionByName(far)), "found-in-windows")


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the first ``positives`` other rows of its label by score, the inner product
    of the integer vectors. Its negatives are, for each positive, the first ``negatives`` rows of another
    label whose score is between ``low`` and ``high`` percent of the positive's. Ties go to the smaller id;
    with fewer rows than asked for, all are returned.

    Rows without an id, label or vector, with a null or non-finite component, or with an integer vector of
    length 2^28 or more take no part. Of rows that repeat an id, the one with the smallest label and vector
    does. A shorter vector counts as padded with zeros. No rows give no rows. Other columns are ignored.
    """
    kept = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          integers(F.col(vector_column)).alias("v"), is_anchor.alias("anchor"))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    kept = kept.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").withColumn("square", square).where(F.col("square") < LONGEST)
    rows = stored(kept.groupBy("id").agg(F.min(F.struct("label", "v", "anchor", "square")).alias("row")).select("id", "row.*"), "labelled-vectors")
    count, width, longest = rows.agg(F.count("*"), F.max(F.size("v")), F.max("square")).first()
    width = max(width or 0, 1)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))
    tree = fitted(rows, count, longest or 1.0, width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(matrix(batch.column("v"), width))))

    placed = stored(rows.select("id", "label", "v", "anchor").mapInArrow(place, "id bigint, label bigint, v array<bigint>, anchor boolean, leaf bigint"), "placed-vectors")
    leaves = stored(packed(placed, BLOCK, width), "leaf-blocks")
    anchors = placed.where("anchor").drop("anchor")

    anywhere = [F.array(F.lit(x).cast("long")).alias(name) for x, name in ((-EVERY, "low"), (EVERY, "high"))]
    alike = search(tree, anchors.select("*", *anywhere), leaves, width, True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best_first = F.array_sort(F.collect_list(F.struct("place", "positive_score"))).positive_score
    # an empty window, from 1 to 0, stands for a missing positive or one with a negative score
    lists = alike.groupBy(F.col("anchor_id").alias("id")).agg(best_first.alias("of"))
    numbers = F.array(*map(F.lit, range(positives)))

    def window(edge) -> Column:
        return F.transform(numbers, lambda n: F.coalesce(edge(F.get("of", n)), edge(F.lit(-1).cast("long"))))

    least = window(lambda s: F.when(s < 0, 1).otherwise(F.call_function("div", s * low + 99, F.lit(100))).cast("long"))
    most = window(lambda s: F.when(s < 0, 0).otherwise(F.call_function("div", s * high, F.lit(100))).cast("long"))
    found = search(tree, anchors.join(lists, "id").select(*anchors.columns, least.alias("low"), most.alias("high")), leaves, width, False, negatives)
    return found.withColumn("place", F.col("slot").cast("int") + 1).join(alike, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
