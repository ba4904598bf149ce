"""Joins between survey modules and grains.

Spark never matches null keys, so null-key rows of an outer join can only
come out unmatched. Left as they are, they all hash to one reducer; a module
where a third of the keys are blank would put a third of the rows in one
task. ``outer_join`` spreads them by a hash of the row instead, or of its file
positions if it has any, so that columns nobody uses needn't be read for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.sources.tables import POS


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_spread``: 0 for rows with all keys, a hash of the row or its positions for the others."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    told = [c for c in df.columns if c.startswith(POS)] or df.columns
    return df.withColumn("_spread", F.when(complete, F.lit(0).cast("long")).otherwise(F.xxhash64(*told)))


def outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full",
               partitions: int | None = None) -> DataFrame:
    """``left``/``full`` outer equi-join by name (keys coalesced); rows with a null key match nothing.

    ``partitions`` is the number of partitions that both sides are dealt into.
    """
    keys = list(keys)
    if how not in ("left", "full"):
        raise ValueError(f"unsupported outer join: {how}")
    on = [*keys, "_spread"]
    sides = [_spread(df, keys) for df in (left, right)]
    if partitions:
        sides = [df.repartition(partitions, *on) for df in sides]
    return sides[0].join(sides[1], on, how).drop("_spread")


def left_join_fold(base: DataFrame, modules: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join each (module, keys) onto the base in turn."""
    out = base
    for df, keys in modules:
        out = out.join(df, list(keys), "left")
    return out
