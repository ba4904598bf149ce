"""The analytic table: one complete, labelled child per row, in two builds.

``analytic_from_unified`` narrows the unified table. ``analytic_direct`` goes
straight from six modules with inner joins and deduplicates only after
dropping incomplete rows, so it can keep a child whose first record was
incomplete but whose repeat is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.functions.codes import decode, stunting_label
from tallakit.functions.geo import geo_labels
from tallakit.functions.keys import child_key
from tallakit.functions.numeric import rescale, sentinel_to_null
from tallakit.functions.text import blank_to_null, normalize_key
from tallakit.operators.columns import complete_cases, require_columns, select_required
from tallakit.operators.dedup import first_row_per_key
from tallakit.plans.publish import published_dir, unified_columns
from tallakit.plans.unified import POSITIONS
from tallakit.sources.tables import POS, read_table, written_table

ANALYTIC_KEY = ("CASEID", "LLAVE_NINIO")


def with_label(df: DataFrame) -> DataFrame:
    """Add the stunting label from haz_score when the table lacks it."""
    if spec.LABEL not in df.columns and "haz_score" in df.columns:
        return df.withColumn(spec.LABEL, stunting_label("haz_score"))
    return df


def narrow_to_analytic(unified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Required columns, complete cases, then the first row per (CASEID, LLAVE_NINIO).

    ``extra`` columns of the same rows follow; a null there drops no row.
    """
    df = with_label(unified)
    require_columns(df, spec.ANALYTIC_COLUMNS)
    order = [c for c in POSITIONS if c in df.columns] or list(spec.ANALYTIC_COLUMNS)
    complete = complete_cases(df, spec.ANALYTIC_COLUMNS)
    first = first_row_per_key(complete, list(ANALYTIC_KEY), order)
    return select_required(first, [*spec.ANALYTIC_COLUMNS, *extra]).withColumn(
        spec.LABEL, F.col(spec.LABEL).cast("int"))


def analytic_from_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytic table narrowed from the unified table, of which it reads the children's rows."""
    return narrow_to_analytic(unified_columns(spark, data_dir, [*spec.ANALYTIC_COLUMNS, *POSITIONS], spec.LEVEL_CHILD))


#: Columns of the unified table that ``extend`` reads besides the analytic ones.
EXTENDED_SOURCES = ("NIVEL_REGISTRO", "H0_UBIGEO", "RECH23_SHREGION", "peso_madre_kg", "REC41_M4", "H0_HV009")
#: Months of breastfeeding: the code for a child that was never breastfed.
NEVER_BREASTFED = 94


def extend(unified: DataFrame) -> DataFrame:
    """The analytic rows with six more predictors: geography, mother's body mass, breastfeeding, household size.

    A missing new value is null.
    """
    metres = F.col("talla_madre_cm") / 100
    new = {
        "departamento": geo_labels("H0_UBIGEO")["departamento"],
        "region": blank_to_null("RECH23_SHREGION"),
        "imc_madre": F.try_divide(F.col("peso_madre_kg"), metres * metres),
        "meses_lactancia": sentinel_to_null("REC41_M4", (*spec.MISSING_CODES, NEVER_BREASTFED)),
        "miembros_hogar": sentinel_to_null("H0_HV009"),
    }
    children = unified.where(F.col("NIVEL_REGISTRO") == spec.LEVEL_CHILD).groupBy("HHID").agg(
        F.count(F.lit(1)).alias("ninos_menores_5"))
    rows = narrow_to_analytic(unified.withColumns(new), list(new))
    return rows.join(children, "HHID", "left").select(*rows.columns, "ninos_menores_5")


def analytic_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended analytic table from the children's rows of the unified table."""
    return extend(unified_columns(spark, data_dir, [*spec.ANALYTIC_COLUMNS, *EXTENDED_SOURCES, *POSITIONS], spec.LEVEL_CHILD))


# Raw columns read by the direct build, per module.
DIRECT_COLUMNS = {
    "hh_base": ("hhid", "hv025"),
    "hh_services": ("hhid", "hv201", "hv205", "hv270"),
    "woman_base": ("caseid", "hhid", "v106"),
    "woman_anthro": ("caseid", "v438"),
    "birth_history": ("caseid", "midx", "m19"),
    "child_anthro": ("caseid", "hwidx", "hw1", "hw70"),
}
DIRECT_POSITIONS = ("_pos_c", "_pos_b", "_pos_w", "_pos_wa", "_pos_h", "_pos_hs")


def _direct_module(spark, data_dir, table, pos_name) -> DataFrame:
    df = read_table(spark, data_dir, table)
    cols = DIRECT_COLUMNS[table]
    raw = select_required(df, [*cols, POS])
    out = []
    for c in cols:
        if c in ("hhid", "caseid"):
            out.append(normalize_key(c).alias(c.upper()))
        elif c in ("hwidx", "midx"):
            out.append(normalize_key(c).alias(spec.CHILD_INDEX))
        else:
            out.append(F.col(c))
    return raw.select(*out, F.col(POS).alias(pos_name))


def direct_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six modules inner-joined, no deduplication, with typed analytic columns.

    Every module is parsed, rescaled and decoded on its own side before the
    joins, so a later null filter on the analytic columns becomes a plain
    ``isnotnull`` that the optimizer pushes below each join to the scans.
    """
    hh = _direct_module(spark, data_dir, "hh_base", "_pos_h").select(
        "HHID", decode("hv025", spec.ZONE_LABELS).alias("zona"),
        rescale("hv025").alias("HV025"), "_pos_h")
    services = _direct_module(spark, data_dir, "hh_services", "_pos_hs").select(
        "HHID",
        decode("hv201", spec.WATER_LABELS).alias("agua"),
        decode("hv205", spec.SANITATION_LABELS).alias("saneamiento"),
        decode("hv270", spec.WEALTH_LABELS).alias("riqueza"),
        rescale("hv270").alias("HV270"), "_pos_hs")
    woman = _direct_module(spark, data_dir, "woman_base", "_pos_w").select(
        "CASEID", "HHID", decode("v106", spec.EDUCATION_LABELS).alias("educacion_madre"),
        rescale("v106").alias("V106"), "_pos_w")
    height = _direct_module(spark, data_dir, "woman_anthro", "_pos_wa").select(
        "CASEID", rescale("v438", 10.0).alias("talla_madre_cm"), "_pos_wa")
    births = _direct_module(spark, data_dir, "birth_history", "_pos_b").select(
        "CASEID", spec.CHILD_INDEX, rescale("m19", 1000.0).alias("peso_nacer_kg"), "_pos_b")
    measures = _direct_module(spark, data_dir, "child_anthro", "_pos_c").select(
        "CASEID", spec.CHILD_INDEX, rescale("hw70", 100.0).alias("haz_score"),
        rescale("hw1").alias("edad_meses"), "_pos_c")
    households = hh.join(services, "HHID")
    women = woman.join(height, "CASEID")
    children = births.join(measures, ["CASEID", spec.CHILD_INDEX])
    joined = children.join(women, "CASEID").join(households, "HHID")
    return joined.select(
        "CASEID", "HHID",
        child_key("HHID", "CASEID", spec.CHILD_INDEX).alias("LLAVE_NINIO"),
        "haz_score", "edad_meses", "peso_nacer_kg", "talla_madre_cm",
        "zona", "agua", "saneamiento", "riqueza", "educacion_madre",
        stunting_label("haz_score").alias(spec.LABEL),
        "V106", "HV270", "HV025",
        *DIRECT_POSITIONS,
    )


def analytic_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytic table built straight from the modules; dedup after the complete-case filter."""
    complete = complete_cases(direct_joined(spark, data_dir), spec.ANALYTIC_COLUMNS)
    first = first_row_per_key(complete, list(ANALYTIC_KEY), list(DIRECT_POSITIONS))
    return select_required(first, spec.ANALYTIC_COLUMNS)


STORED_TABLE = "analitico_split.parquet"


def stored_analytic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytic table with its stratified ``split``, written once per input folder and read back.

    Statistics and model jobs all start from it, so a run of many jobs builds
    the unified and analytic tables once.
    """
    from tallakit.ml.prepare import stratified_split
    from tallakit.sources.csv import path_complete

    path = f"{published_dir(spark, data_dir)}/{STORED_TABLE}"
    if not path_complete(spark, path):
        table = written_table(analytic_from_unified(spark, data_dir), "analytic")  # the split passes over it several times
        stratified_split(table).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
