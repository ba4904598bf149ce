"""Social-programme membership flags per household."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.functions.text import blank_to_null, normalize_key
from tallakit.spec import PROGRAM_TOTAL, ROSTERS


def flag_name(roster: str) -> str:
    return f"programa_{roster.lower()}"


def flag_columns(rosters: Sequence[str] = ROSTERS) -> list[str]:
    return [flag_name(r) for r in rosters] + [PROGRAM_TOTAL]


def program_flags(rosters_df: DataFrame, rosters: Sequence[str] = ROSTERS,
                  roster_col: str = "roster", key: str = "hhid") -> DataFrame:
    """One row per household in any roster: a 0/1 flag per programme and their sum.

    One hash aggregate with map-side combine replaces a join per roster; a
    household repeated in a roster counts once, a roster with no rows gives
    an all-zero column.
    """
    cleaned = rosters_df.select(
        normalize_key(blank_to_null(F.col(key))).alias("HHID"),
        blank_to_null(F.col(roster_col)).alias("_roster"),
    ).filter(F.col("HHID").isNotNull())
    flags = [
        F.max(F.when(F.col("_roster") == F.lit(r), 1).otherwise(0)).cast("int").alias(flag_name(r))
        for r in rosters
    ]
    agg = cleaned.groupBy("HHID").agg(*flags)
    total = sum((F.col(flag_name(r)) for r in rosters), F.lit(0)).cast("int")
    return agg.withColumn(PROGRAM_TOTAL, total)


def attach_flags(df: DataFrame, flags: DataFrame, key: str = "HHID",
                 rosters: Sequence[str] = ROSTERS) -> DataFrame:
    """Left-join the flags on the household key; non-members get 0 everywhere."""
    cols = flag_columns(rosters)
    joined = df.join(flags, key, "left")
    return joined.select(
        *[c for c in joined.columns if c not in cols],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in cols],
    )
