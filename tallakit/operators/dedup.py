"""First row per key in file order.

``dropDuplicates`` keeps an arbitrary row, so the first row is chosen with
``row_number`` over the key ordered by the file position. Spark plans this
with a partial ``WindowGroupLimit`` before the shuffle, so a key repeated
millions of times ships at most one row per input task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallakit.sources.tables import POS


def _order_cols(order) -> list[Column]:
    items = [order] if isinstance(order, (str, Column)) else list(order)
    return [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in items]


def first_row_per_key(df: DataFrame, keys: Sequence[str], order=POS) -> DataFrame:
    """Keep, for each distinct key (null included), the earliest row, whole and unchanged."""
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_row_per_level_key(df: DataFrame, level: str, keys_by_level: dict[str, Sequence[str]], order) -> DataFrame:
    """One window over level-masked keys: each level deduplicates on its own key columns.

    A key of every level needs no mask, so rows that are partitioned by it aren't shuffled again.
    """
    all_keys = list(dict.fromkeys(k for ks in keys_by_level.values() for k in ks))
    masked = []
    for k in all_keys:
        levels = [lv for lv, ks in keys_by_level.items() if k in ks]
        if len(levels) == len(keys_by_level):
            masked.append(F.col(k))
            continue
        masked.append(F.when(F.col(level).isin(levels), F.col(k)).alias(f"_k_{k}"))
    w = Window.partitionBy(F.col(level), *masked).orderBy(*_order_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
