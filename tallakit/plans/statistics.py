"""Descriptive jobs over the analytic table and the unified child rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.operators import stats
from tallakit.plans import analytic, publish
from tallakit.session import work_dir
from tallakit.sources.csv import written_csv
from tallakit.sources.tables import read_table
from tallakit.functions.numeric import rescale
from tallakit.functions.text import normalize_key
from tallakit.operators.dedup import first_row_per_key
from tallakit.sources.tables import POS

NUMERIC = ("haz_score", "edad_meses", "peso_nacer_kg", "talla_madre_cm")
CORRELATED = ("haz_score", "edad_meses", "peso_nacer_kg", "talla_madre_cm", "V106", "HV270", "HV025")
DISPLAY_NAMES = {"V106": "V106 (Educacion Madre)", "HV270": "HV270 (Riqueza)", "HV025": "HV025 (Zona)"}


def _analytic(spark, data_dir) -> DataFrame:
    return analytic.stored_analytic(spark, data_dir).drop("split")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the analytic measures."""
    return stats.describe_numeric(_analytic(spark, data_dir), NUMERIC)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children, stunted cases, prevalence, mean score and age range."""
    return stats.headline_metrics(_analytic(spark, data_dir), spec.LABEL, "haz_score", "edad_meses")


def prevalence_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stunting by zone, mother's education and wealth quintile."""
    return stats.prevalence_by_group(_analytic(spark, data_dir), spec.LABEL, ("zona", "educacion_madre", "riqueza"))


def _ordered_distribution(df: DataFrame, group: str, order) -> DataFrame:
    dist = stats.grouped_distribution(df, group, "haz_score")
    out = stats.order_by_categories(dist, group, order)
    return out.select("ordinal", group, "mean", "median", "std", "count", "q1", "q3", "iqr", "outliers")


def grouped_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height-for-age distribution per wealth quintile, in quintile order."""
    return _ordered_distribution(_analytic(spark, data_dir), "riqueza", spec.WEALTH_ORDER)


def grouped_distribution_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height-for-age distribution per level of mother's education, in level order."""
    return _ordered_distribution(_analytic(spark, data_dir), "educacion_madre", spec.EDUCATION_ORDER)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the score per level of mother's education."""
    return stats.box_stats(_analytic(spark, data_dir), "educacion_madre", "haz_score")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height-for-age score in 50 equal-width bins."""
    return stats.histogram(_analytic(spark, data_dir), "haz_score", 50)


def histogram_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in months in 60 equal-width bins."""
    return stats.histogram(_analytic(spark, data_dir), "edad_meses", 60)


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the score on 200 grid points."""
    return stats.kde_curve(_analytic(spark, data_dir), "haz_score", 200)


def ols_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines of the score on birth weight and on mother's height."""
    return stats.ols_trend(_analytic(spark, data_dir), "haz_score", ("peso_nacer_kg", "talla_madre_cm"))


def order_by_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children and mean score per wealth quintile in quintile order."""
    df = _analytic(spark, data_dir).filter(F.col("riqueza").isNotNull())
    agg = df.groupBy("riqueza").agg(F.count(F.lit(1)).alias("n"), F.avg("haz_score").alias("mean_haz"))
    return stats.order_by_categories(agg, "riqueza", spec.WEALTH_ORDER).select("ordinal", "riqueza", "n", "mean_haz")


def seeded_order(key: str, seed: int = 42):
    """Reproducible pseudo-random order from the first 8 hex digits of md5('<seed>:<key>')."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10).cast("long")


def sample_n(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) analytic rows chosen by seed and child key, for scatter views."""
    df = _analytic(spark, data_dir)
    ordered = df.orderBy(seeded_order("LLAVE_NINIO", seed), F.col("LLAVE_NINIO"), F.col("CASEID"))
    return ordered.limit(n)


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution over the unified child rows, with both prevalence denominators."""
    kids = publish.unified_columns(spark, data_dir, ["haz_score"], spec.LEVEL_CHILD)
    return stats.distribution_summary(kids, "haz_score", spec.STUNTING_CUTOFF)


def correlation_matrix(spark: SparkSession, data_dir: str, display_names: bool = False) -> DataFrame:
    """Pairwise-complete Pearson matrix of child, mother and household variables."""
    rows = analytic.direct_joined(spark, data_dir)
    return stats.correlation_matrix(rows, CORRELATED, DISPLAY_NAMES if display_names else None)


def descriptive_parts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables of the descriptive study, each as ``group_value, statistic, value``."""
    def long(df: DataFrame, names, group=None) -> DataFrame:
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("double").alias("value")) for c in names]))
        return df.select((F.col(group) if group else F.lit(None).cast("string")).alias("group_value"), values)

    haz = distribution_summary(spark, data_dir)
    corr = correlation_matrix(spark, data_dir)
    names = ("mean", "median", "std", "count", "q1", "q3", "iqr", "outliers")
    return {
        "haz": long(haz, haz.columns),
        "corr": corr.select(F.col("var_a").alias("group_value"), F.col("var_b").alias("statistic"), F.col("r").alias("value")),
        "riqueza": long(grouped_distribution(spark, data_dir), names, "riqueza"),
        "educacion": long(grouped_distribution_education(spark, data_dir), names, "educacion_madre"),
    }


def descriptive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The descriptive study as one long table; each of its parts is written as ``<part>.csv``.

    They go to ``out_dir``, by default a new folder of the shared work folder.
    """
    out_dir = out_dir or work_dir(spark, "descriptive-report")
    parts = [written_csv(table, f"{out_dir}/{part}.csv").select(F.lit(part).alias("part"), "*")
             for part, table in descriptive_parts(spark, data_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def approx_grouped_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of mother's height and weight per department (rank error 0.1%)."""
    women = read_table(spark, data_dir, "woman_base").select(
        normalize_key("caseid").alias("CASEID"), "ubigeo", POS)
    women = first_row_per_key(women, ["CASEID"]).drop(POS)
    anthro = read_table(spark, data_dir, "woman_anthro").select(
        normalize_key("caseid").alias("CASEID"), rescale("v438", 10.0).alias("talla_madre_cm"),
        rescale("v437", 10.0).alias("peso_madre_kg"), POS)
    anthro = first_row_per_key(anthro, ["CASEID"]).drop(POS)
    from tallakit.functions.geo import geo_labels

    joined = women.join(anthro, "CASEID").select(
        geo_labels("ubigeo")["departamento"].alias("departamento"), "talla_madre_cm", "peso_madre_kg")
    return stats.approx_grouped_quantiles(joined, "departamento", ("talla_madre_cm", "peso_madre_kg"))
