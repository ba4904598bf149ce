"""Social programmes and young children: who is reached, and how stunting differs from similar children outside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.operators.programs import flag_name
from tallakit.plans import publish
from tallakit.plans.analytic import narrow_to_analytic
from tallakit.plans.unified import POSITIONS

FLAGS = tuple(flag_name(roster) for roster in spec.ROSTERS)


def counts_by_programme(rows: DataFrame, groups: Sequence[str], flags: Sequence[str] = FLAGS) -> DataFrame:
    """Per group and programme: ``children, stunted, members, stunted_members``.

    All programmes are counted in one aggregate, so the rows are shuffled once, as one partial count a group.
    """
    label = F.col(spec.LABEL) == 1
    each = [F.struct(F.lit(flag).alias("programa"), F.count_if(F.col(flag) == 1).alias("members"),
                     F.count_if((F.col(flag) == 1) & label).alias("stunted_members")) for flag in flags]
    counts = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("children"), F.count_if(label).alias("stunted"),
                                       F.array(*each).alias("_each"))
    return counts.select(*groups, "children", "stunted", F.inline("_each"))


def coverage(rows: DataFrame) -> DataFrame:
    """Share of children in each programme per wealth quintile, and the stunted share inside and outside it.

    Rows without a label or a quintile are left out. A share of no children is null.
    """
    usable = rows.where(F.col(spec.LABEL).isNotNull() & F.col("riqueza").isNotNull())
    others = F.col("children") - F.col("members")
    stunted_others = F.col("stunted") - F.col("stunted_members")
    return counts_by_programme(usable, ["riqueza"]).select(
        "programa", "riqueza", "children", "members", (F.col("members") / F.col("children")).alias("coverage"),
        "stunted_members", stunted_others.alias("stunted_others"),
        F.try_divide("stunted_members", "members").alias("prevalence_members"),
        F.try_divide(stunted_others, others).alias("prevalence_others"))


def matched_difference(rows: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Stunted share of programme members against children outside the programme in the same stratum.

    Each stratum's outside share weighs as much as its members. Members of a stratum without anybody outside
    have no match and stay out of the comparison. Every programme has a row, also one without members.
    """
    a, b = F.col("members"), F.col("children") - F.col("members")
    outside = F.col("stunted") - F.col("stunted_members")
    pooled = F.col("stunted") / F.col("children")
    both = (a > 0) & (b > 0)
    sums = counts_by_programme(rows, strata).groupBy("programa").agg(
        F.sum(a).alias("members"), F.sum(F.when(both, a).otherwise(0)).alias("matched"),
        F.sum(F.when(both, F.col("stunted_members"))).alias("_inside"),
        F.sum(F.when(both, a * outside / b)).alias("_outside"),
        F.sum(F.when(both, a * a * pooled * (1 - pooled) * (1 / a + 1 / b))).alias("_variance"))
    programmes = rows.sparkSession.createDataFrame([(flag,) for flag in FLAGS], "programa string")
    found = F.broadcast(programmes).join(sums, "programa", "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("members", "matched")})
    inside, similar = F.try_divide("_inside", "matched"), F.try_divide("_outside", "matched")
    return found.select("programa", "members", "matched", inside.alias("prevalence_members"), similar.alias("prevalence_others"),
                        (inside - similar).alias("difference"), F.try_divide(F.sqrt("_variance"), "matched").alias("std_error"))


def programme_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each social programme reaches young children, by wealth."""
    return coverage(publish.unified_columns(spark, data_dir, ["riqueza", spec.LABEL, *FLAGS], spec.LEVEL_CHILD))


def programme_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stunting of programme members against children alike in zone, wealth, mother's education and age in years."""
    rows = narrow_to_analytic(publish.unified_columns(
        spark, data_dir, [*spec.ANALYTIC_COLUMNS, *FLAGS, *POSITIONS], spec.LEVEL_CHILD), FLAGS)
    years = F.floor(F.col("edad_meses") / 12).alias("years")
    return matched_difference(rows.select("*", years), ["zona", "riqueza", "educacion_madre", "years"])
