"""Exact global ranks and running sums without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. Here the
rows are range-partitioned on the sort key and sorted inside each range; the
ranges are checkpointed so their membership is stable, each range is totalled
(one row per range, a size fixed by the number of ranges), the offsets are
broadcast back, and ranks and running sums are finished inside each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallakit.session import ensure_checkpoint_dir


def _ranges(df: DataFrame, order: Sequence[Column], n_ranges: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    part = df.repartitionByRange(max(n, 1), *order).sortWithinPartitions(*order)
    tagged = part.select("*", F.spark_partition_id().alias("_b"), F.monotonically_increasing_id().alias("_m"))
    return tagged.checkpoint(eager=True)


def global_order(df: DataFrame, order: Sequence[Column], sums: Sequence[str] = (),
                 rank_col: str = "_rank", n_ranges: int | None = None) -> DataFrame:
    """Add a 1-based rank in ``order`` (ties broken arbitrarily) and inclusive running sums.

    ``order`` should break ties fully when a reproducible rank is needed.
    Running sums are named ``cum_<column>``.
    """
    tagged = _ranges(df, order, n_ranges)
    totals = tagged.groupBy("_b").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    joined = tagged.join(F.broadcast(offsets), "_b")
    within = Window.partitionBy("_b").orderBy("_m")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *df.columns,
        (F.col("_o_n") + F.row_number().over(within)).cast("long").alias(rank_col),
        *[(F.col(f"_o_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}") for c in sums],
    )
    return out


def rank_within(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "_rank",
                n_ranges: int | None = None) -> DataFrame:
    """1-based rank inside each group value, ordered by ``order``."""
    ranked = global_order(df, [F.col(group).asc_nulls_last(), *order], rank_col=rank_col, n_ranges=n_ranges)
    starts = ranked.groupBy(group).agg((F.min(rank_col) - 1).alias("_start"))
    return ranked.join(starts, [group]).withColumn(rank_col, F.col(rank_col) - F.col("_start")).drop("_start")
