"""Exact top-k search by distributed histogram selection.

All scores are integers. Queries and candidates are dealt into blocks, and every pair of blocks is
scored by one matrix product. A first pass counts each query's scores in wide bins; the bin that
holds its k-th best score is split further until it is one score wide. A last pass keeps the
scores above that value and, of those equal to it, the candidates with the smallest ids.

What leaves a block is already enough for its own best k, so traffic grows with the number of
blocks, not with the number of pairs or of ties.

Blocks compress to a small part of their size in memory, which makes their files look small enough to
broadcast. Joins that grow with the vectors are therefore merge joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallakit.llm.common import stored

SCALE = 256
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
#: Bins per query and pass.
BINS = 1024
#: Squared length from which scores could leave 64 bits.
LONGEST = 2.0**61


def integers(vector: Column) -> Column:
    """floor(256 x) of every component; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("long")))


def blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """``dim, block, ids, vectors``: rows of one length in blocks of about ``size``, as bytes.

    The number of blocks follows the number of rows; a hash of the id deals them out.
    """
    counts = vectors.groupBy(F.size("v").alias("dim")).agg(F.ceil(F.count("*") / size).alias("blocks"))
    dealt = vectors.withColumn("dim", F.size("v")).join(F.broadcast(counts), "dim").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks"))

    def packed(ids: list, rows: list) -> tuple[bytes, bytes]:
        return np.array(ids, "<i8").tobytes(), np.array(rows, "<i8").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come sorted by dimension and block; a block may span Arrow batches
        key, ids, rows = None, [], []
        for batch in batches:
            for dim, block, one, v in zip(*(c.to_pylist() for c in batch.columns)):
                if (dim, block) != key:
                    if ids:
                        yield row(key, ids, rows)
                    key, ids, rows = (dim, block), [], []
                ids.append(one)
                rows.append(v)
        if ids:
            yield row(key, ids, rows)

    def row(key: tuple[int, int], ids: list, rows: list) -> pa.RecordBatch:
        a, b = packed(ids, rows)
        return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int64()), pa.array([a], pa.binary()),
                                           pa.array([b], pa.binary())], ["dim", "block", "ids", "vectors"])

    return stored(dealt.select("dim", "block", "id", "v").repartition("dim", "block").sortWithinPartitions("dim", "block", "id")
                  .mapInArrow(run, "dim int, block bigint, ids binary, vectors binary"), name)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum is a whole number below 2^53."""
    limit = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if limit < 2.0**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def scored(queries: DataFrame, candidates: DataFrame, body, schema: str) -> DataFrame:
    """Run ``body(query ids, state, candidate ids, scores)`` on every pair of blocks."""
    # one row per vector length, so that every query block goes to every candidate block by number
    counts = F.broadcast(candidates.groupBy("dim").agg(F.max("block").alias("last")))
    pairs = queries.join(counts, "dim").select(
        "dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), "state",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("block")).join(candidates.hint("merge"), ["dim", "block"])
    spread = pairs.select("dim", "q_ids", "q_vectors", "state", "ids", "vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, q_ids, q_vectors, state, ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                q, c = (np.frombuffer(x, "<i8").reshape(-1, dim) if dim else np.zeros((len(n) // 8, 0), np.int64)
                        for x, n in ((q_vectors, q_ids), (vectors, ids)))
                q_ids, ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(ids, "<i8")
                yield body(q_ids, np.frombuffer(state, "<i8"), ids, product(q, c), q_ids[:, None] == ids[None, :])

    return spread.mapInArrow(run, schema)


def with_state(queries: DataFrame, found: DataFrame | None, start: int) -> DataFrame:
    """Query blocks with one number per query in the order of their ids: ``found.low``, or ``start``."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                ids = np.frombuffer(r["ids"], "<i8")
                known = dict((x["query_id"], x["low"]) for x in r.pop("found") or [])
                r["state"] = np.array([known.get(i, start) for i in ids.tolist()], "<i8").tobytes()
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("dim", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("state", pa.binary())])
    if found is None:
        joined = queries.withColumn("found", F.array().cast("array<struct<query_id:bigint,low:bigint>>"))
    else:  # at most QUERY_BLOCK rows or so per block
        lists = found.groupBy("dim", "block").agg(F.collect_list(F.struct("query_id", "low")).alias("found"))
        joined = queries.join(lists.hint("merge"), ["dim", "block"], "left")
    return joined.mapInArrow(fill, "dim int, block bigint, ids binary, vectors binary, state binary")


def top_k(vectors: DataFrame, is_query: Column, k: int, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query row its ``k`` best other rows.

    The score is the inner product of the vectors' integer forms; ties go to the smaller id. Rows
    whose vector is null or has a null or non-finite component take no part, nor do rows without an
    id, nor vectors whose integer form has a squared length of ``LONGEST`` or more, as their scores don't fit
    into 64 bits; vectors meet only vectors of their own length. Of rows that repeat an id, one takes part per
    distinct vector. A query with fewer than ``k`` others gets them all. Other columns are ignored.
    """
    usable = vectors.withColumn("_q", is_query).select(F.col(id_column).cast("long").alias("id"), integers(F.col(vector_column)).alias("v"), F.col("_q").alias("q"))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = stored(usable.where("id IS NOT NULL AND v IS NOT NULL").where(square < LONGEST).distinct(), "integer-vectors")
    candidates = blocks(usable.select("id", "v"), CANDIDATE_BLOCK, "candidate-blocks")
    queries = blocks(usable.where("q").select("id", "v"), QUERY_BLOCK, "query-blocks")
    norm = usable.agg(F.max(square)).first()[0] or 0.0
    reach = int(norm) + 1  # no score lies outside [-reach, reach]
    width = 1
    while width * BINS < 2 * reach + 1:
        width *= BINS
    low, above = None, None
    histogram = pa.schema([("query_id", pa.int64()), ("bin", pa.int64()), ("n", pa.int64())])

    def counts(span: int):
        def body(q_ids, lows, ids, scores, own):
            """Counts of the bins in [low, low + BINS * span), from the top until k scores are in."""
            rows = []
            for i, q in enumerate(q_ids.tolist()):
                at = (scores[i][~own[i]] - lows[i]) // span
                at = at[(at >= 0) & (at < BINS)]
                if len(at) > k:
                    at = at[at >= np.partition(at, len(at) - k)[len(at) - k]]
                bins, n = np.unique(at, return_counts=True)
                rows += zip([q] * len(bins), bins.tolist(), n.tolist())
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], schema=histogram)
        return body

    of_block = None
    while True:
        state = with_state(queries, low, -reach)
        bins = scored(state, candidates, counts(width), "query_id bigint, bin bigint, n bigint").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        if above is not None:
            bins = bins.join(above.hint("merge"), "query_id")
        else:
            bins = bins.withColumn("low", F.lit(-reach).cast("long")).withColumn("better", F.lit(0).cast("long"))
        total = bins.withColumn("upto", F.col("better") + F.sum("n").over(down))
        # the bin of the k-th best score, or the lowest one when there are fewer scores
        held = total.withColumn("short", F.col("upto") < k).groupBy("query_id").agg(
            F.max(F.when(~F.col("short"), F.struct("bin", (F.col("upto") - F.col("n")).alias("better"), "low"))).alias("at"),
            F.min(F.struct("bin", (F.col("upto") - F.col("n")).alias("better"), "low")).alias("least"))
        at = F.coalesce("at", "least")
        above = stored(held.select("query_id", (at.low + at.bin * width).alias("low"), at.better.alias("better")), "score-bins")
        if of_block is None:
            of_block = queries.select("dim", "block", F.col("ids")).mapInArrow(unpacked, "dim int, block bigint, query_id bigint")
        low = above.join(of_block.hint("merge"), "query_id")
        if width == 1:
            break
        width //= BINS

    result = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def best(q_ids, lows, ids, scores, own):
        rows = []
        for i, q in enumerate(q_ids.tolist()):
            fit = np.flatnonzero((scores[i] >= lows[i]) & ~own[i])
            fit = fit[np.lexsort((ids[fit], -scores[i][fit]))][:k]
            rows += zip([q] * len(fit), ids[fit].tolist(), scores[i][fit].tolist())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], schema=result)

    found = scored(with_state(queries, low, -reach), candidates, best, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per id of a block."""
    for batch in batches:
        for dim, block, ids in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.frombuffer(ids, "<i8")
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), dim, np.int32)), pa.array(np.full(len(ids), block)), pa.array(ids)],
                                             ["dim", "block", "query_id"])
