"""Survey-weighted prevalence with its sampling error, and the audit of module keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.functions.geo import geo_labels
from tallakit.functions.numeric import parse_number
from tallakit.functions.text import normalize_key
from tallakit.plans import publish
from tallakit.session import work_dir
from tallakit.sources.tables import POS, read_table

NATIONAL = "Nacional"
#: Survey weights are stored as whole numbers of millionths.
WEIGHT_SCALE = 1_000_000


def cluster_prevalence(rows: DataFrame) -> DataFrame:
    """Weighted share of ``y`` and its standard error per ``area`` and for the country.

    ``rows`` has ``area, cluster, weight, y``; rows without a cluster, a label or a positive weight are left
    out. The error comes from the spread of cluster totals (linearization of a ratio) and is null for an
    area with one cluster. No rows give no rows.
    """
    usable = rows.filter("cluster IS NOT NULL AND y IS NOT NULL AND weight > 0")
    twice = usable.select(F.explode(F.array(F.lit(NATIONAL), F.col("area"))).alias("area"), "cluster", "weight", "y")
    clusters = twice.groupBy("area", "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("y")).alias("wy"))
    # one row per department and one for the country
    areas = clusters.groupBy("area").agg(F.sum("n").alias("children"), F.count(F.lit(1)).alias("clusters"),
                                         F.sum("w").alias("_w"), F.sum("wy").alias("_wy"))
    areas = areas.withColumn("prevalence", F.col("_wy") / F.col("_w"))
    deviation = (F.col("wy") - F.col("prevalence") * F.col("w")) / F.col("_w")
    spread = clusters.join(F.broadcast(areas), "area").groupBy("area", "children", "clusters", "prevalence").agg(
        F.sum(deviation * deviation).alias("_z"))
    m = F.col("clusters")
    return spread.select("area", "children", "clusters", "prevalence",
                         F.when(m > 1, F.sqrt(m / (m - 1) * F.col("_z"))).alias("std_error"))


def weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of measured children that are stunted, for the country and every department."""
    rows = publish.unified_columns(spark, data_dir, ["H0_UBIGEO", "H0_HV001", "H0_HV005", spec.LABEL])
    return cluster_prevalence(rows.select(
        geo_labels("H0_UBIGEO")["departamento"].alias("area"), F.col("H0_HV001").alias("cluster"),
        (parse_number("H0_HV005") / WEIGHT_SCALE).alias("weight"), F.col(spec.LABEL).alias("y")))


@dataclass(frozen=True)
class KeyRule:
    """Key columns of a module, and where the last of them must be known."""

    table: str
    key: tuple[str, ...]
    parent: str | None = None
    parent_key: str | None = None


KEY_RULES = (
    KeyRule("hh_base", ("hhid",)),
    KeyRule("hh_services", ("hhid",), "hh_base", "hhid"),
    KeyRule("member_anthro", ("hhid",), "hh_base", "hhid"),
    KeyRule("woman_base", ("caseid",), "hh_base", "hhid"),
    KeyRule("woman_anthro", ("caseid",), "woman_base", "caseid"),
    KeyRule("child_anthro", ("caseid", "hwidx"), "woman_base", "caseid"),
    KeyRule("birth_history", ("caseid", "midx"), "woman_base", "caseid"),
    KeyRule("programme_rosters", ("roster", "hhid"), "hh_base", "hhid"),
)
REASONS = ("null_key", "repeated", "orphan")


def key_reasons(rows: DataFrame, rule: KeyRule, parents: DataFrame | None) -> DataFrame:
    """Module rows with ``reason``: null_key, repeated (an earlier row has the key), orphan, or null if usable.

    Keys are compared after normalizing white space. ``rows`` carries the file position.
    """
    keys = [f"_k{i}" for i in range(len(rule.key))]
    keyed = rows.withColumns({k: normalize_key(F.col(f"`{c}`")) for k, c in zip(keys, rule.key)})
    if rule.parent_key:
        keyed = keyed.withColumn("_parent", normalize_key(rule.parent_key))
    whole = F.lit(True)
    for k in keys:
        whole = whole & F.col(k).isNotNull()
    # rows without a key are spread by their position, as they are never compared
    spread = F.when(whole, F.lit(None)).otherwise(F.xxhash64(POS))
    ordered = keyed.withColumn("_n", F.row_number().over(Window.partitionBy(*keys, spread).orderBy(POS)))
    lost = F.lit(False)
    if parents is not None:
        known = parents.select(normalize_key(rule.parent_key).alias("_known")).filter("_known IS NOT NULL").distinct()
        ordered = ordered.join(known, F.col("_parent") == F.col("_known"), "left")
        lost = F.col("_known").isNull()
    reason = F.when(~whole, REASONS[0]).when(F.col("_n") > 1, REASONS[1]).when(lost, REASONS[2])
    return ordered.select(*[F.col(f"`{c}`") for c in rows.columns], reason.alias("reason"))


def module_key_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of every module by what their key allows; rejected rows are set aside with the reason.

    They are written to ``<out_dir>/<module>``, by default in a fresh folder of the work folder.
    """
    target = out_dir or work_dir(spark, "rejected-keys")
    parts = []
    for rule in KEY_RULES:
        parents = read_table(spark, data_dir, rule.parent, position=False) if rule.parent else None
        rows = read_table(spark, data_dir, rule.table)
        rejected = key_reasons(rows, rule, parents).filter("reason IS NOT NULL").drop(POS).withColumn("module", F.lit(rule.table))
        rejected.write.parquet(f"{target}/{rule.table}")
        found = spark.read.schema(rejected.schema).parquet(f"{target}/{rule.table}").agg(
            *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
        total = read_table(spark, data_dir, rule.table, position=False).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(total.join(F.broadcast(found)).select(F.lit(rule.table).alias("module"), "n_rows", *REASONS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("usable", F.col("n_rows") - sum((F.col(r) for r in REASONS), F.lit(0)))
