"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight and a schedule that says when in training its tokens are wanted.
A source's target is its weighted share of all words, at most ``max_epochs`` times its own
size; what a capped source can't take is shared among the others. Its documents, in a fixed
pseudo-random order, then take words until the target is met: whole passes first, then a last
partial pass. A document's place in that order is its share of the source's token demand;
inverting the integrated schedule at that share gives its training position, and the result
is range-sorted by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallakit.llm.common import WORD, stored, whole_row

#: Source weights by rank of the source's name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Relative demand at equally spaced points of training, repeating like the weights:
#: steady, fading out, and saved for the end.
SCHEDULES = ((1.0, 1.0), (2.0, 1.0, 0.5), (0.5, 1.0, 2.0))
MAX_EPOCHS = 3


def inverted_schedule(share: Column, demand: Sequence[float]) -> Column:
    """Training time in [0, 1] at which ``share`` of a source's tokens has been asked for.

    ``demand`` is linear between its points, so the integral is quadratic in each piece.
    """
    pieces = len(demand) - 1
    areas = [(a + b) / 2 for a, b in zip(demand, demand[1:])]
    total, before, time = sum(areas), 0.0, None
    for k, area in enumerate(areas):
        left, slope = demand[k], demand[k + 1] - demand[k]
        need = F.greatest(share * total - before, F.lit(0.0))
        # need = left * x + slope * x^2 / 2, in the form that is stable for a small slope
        x = 2 * need / (left + F.sqrt(F.greatest(left * left + 2 * slope * need, F.lit(1e-300))))
        here = (k + F.least(x, F.lit(1.0))) / pieces
        before += area
        time = F.when(share * total <= before, here) if time is None else time.when(share * total <= before, here)
    return time.otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``source, source_size, rank, target`` from ``source, source_size``: one row per source.

    Sources are ranked by name in code-point order, null last. Ordered by how soon they reach
    their cap, the first sources are capped and the rest share what is left by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    cap = max_epochs * F.col("source_size").cast("double")
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.col("capped")) / F.col("open_weight")
    ranked = (sizes.withColumn("rank", rank).withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("total", F.sum("source_size").over(everything).cast("double"))
              .withColumn("capped", F.coalesce(F.sum("cap").over(soonest), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(soonest), F.lit(0.0)))
              # the water level: set by the first source that doesn't reach its cap
              .withColumn("reach", F.when(F.col("cap") >= F.col("weight") * level, F.struct(F.col("cap") / F.col("weight"), "rank", level.alias("level"))))
              .withColumn("level", F.min("reach").over(everything).level))
    target = F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap")))
    return ranked.select("source", "source_size", "rank", target.alias("target"))


def mix(docs: DataFrame, *, weights: Sequence[float] = WEIGHTS, schedules=SCHEDULES,
        max_epochs: int = MAX_EPOCHS, carry: Sequence[str] | None = None) -> DataFrame:
    """Assign every document the words it contributes and its training positions.

    Returns ``row`` (the input row, or its columns ``carry``), ``draw`` (a hash of its id and text), ``size``
    (its words), ``source_size``, ``target``,
    ``taken`` (its words in the mix, repeats counted) and ``positions``, one per pass that takes
    it; the last pass may take part of a document. Rows are not sorted.

    A null or blank text has size 0 and takes nothing; a null source is a source of its own;
    repeated rows count each. An empty table gives an empty result. The order is a hash of id and
    text, so reruns agree.
    """
    spark = docs.sparkSession
    buckets = 4 * max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sized = docs.select(
        whole_row(docs.select(*carry) if carry else docs), F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"),
    ).withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    # A source may hold a third of all rows: running sums go bucket by bucket, from offsets per bucket.
    cells = sized.groupBy("source", "bucket").agg(F.sum("size").alias("cell_size"))
    per_source = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("source", "bucket", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(per_source, weights, max_epochs)
    plan = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select(
        F.col("o.source").alias("of"), F.col("bucket").alias("at"), "offset", "source_size", "rank", "target")

    in_cell = Window.partitionBy("source", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.expr("CAST(round(target) AS BIGINT) DIV source_size")).otherwise(0)
    placed = (sized.join(plan, F.expr("source <=> of AND bucket = at"))
              .withColumn("before", F.col("offset") + F.coalesce(F.sum("size").over(in_cell), F.lit(0)))
              .withColumn("passes", passes)
              .withColumn("rest", wanted - F.col("passes") * F.col("source_size"))
              .withColumn("last", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before"))))
              .withColumn("taken", F.col("passes") * F.col("size") + F.col("last")))
    count = F.when(F.col("size") == 0, 0).otherwise(F.col("passes") + (F.col("last") > 0).cast("long"))

    def position(turn: Column) -> Column:
        share = (turn * F.col("source_size") + F.col("before")) / F.greatest(wanted, F.lit(1))
        chosen = inverted_schedule(share, schedules[0])
        for k, demand in enumerate(schedules[1:], 1):
            chosen = F.when(F.col("rank") % len(schedules) == k, inverted_schedule(share, demand)).otherwise(chosen)
        return chosen

    turns = F.filter(F.array(*[F.lit(k) for k in range(max_epochs)]), lambda k: k < count)
    return placed.select("row", "draw", "size", "source_size", "target", "taken",
                         F.transform(turns, position).alias("positions"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order: one row per pass that takes a document, input columns only.

    A document that the last pass takes in part is repeated whole when at least half of it was due.
    """
    mixed = mix(docs, carry=["doc_id"], **options)
    whole = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    # positions are found on ids and sizes alone; rows with the same id and text take one list each
    turns = mixed.select("draw", F.slice("positions", F.lit(1), whole).alias("turns")).where(F.size("turns") > 0)
    turns = stored(turns.groupBy("draw").agg(F.collect_list("turns").alias("lists")), "training-positions")
    copy = F.row_number().over(Window.partitionBy("draw").orderBy("draw"))
    rows = docs.select(whole_row(docs), F.xxhash64("doc_id", "text").alias("draw")).join(turns, "draw").withColumn("copy", copy)
    return (rows.select("row", F.explode(F.get("lists", F.col("copy") - 1)).alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select("row.*"))
