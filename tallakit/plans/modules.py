"""Jobs over single raw modules and small module joins.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per module, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.functions.codes import decode
from tallakit.functions.codes import stunting_label as stunting_label_col
from tallakit.functions.display import age_text as age_text_col
from tallakit.functions.geo import geo_codes as geo_code_cols
from tallakit.functions.geo import geo_labels as geo_label_cols
from tallakit.functions.keys import child_key as child_key_col
from tallakit.functions.numeric import parse_number, rescale, sentinel_to_null as sentinel_col
from tallakit.functions.text import normalize_key
from tallakit.operators import clean, columns, dedup, joins, programs
from tallakit.plans import unified
from tallakit.sources.tables import POS, read_table, written_table


def _raw(spark, data_dir, table) -> DataFrame:
    return read_table(spark, data_dir, table, position=False)


def _public(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household services module with every cell stripped and blanks as null."""
    return clean.blank_to_null_all(_raw(spark, data_dir, "hh_services"))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Woman module with normalized woman and household keys."""
    return clean.normalize_keys(_raw(spark, data_dir, "woman_base"), ["caseid", "hhid"])


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child measurements parsed as numbers with missing-value codes removed (unscaled)."""
    df = _raw(spark, data_dir, "child_anthro")
    measures = ["hw1", "hw2", "hw3", "hw70", "hw71", "hw72"]
    return df.select(
        normalize_key("caseid").alias("CASEID"), normalize_key("hwidx").alias(spec.CHILD_INDEX),
        *[sentinel_col(c).alias(c) for c in measures],
    )


def rescale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height-for-age score and age in natural units."""
    df = _raw(spark, data_dir, "child_anthro")
    return df.select(
        normalize_key("caseid").alias("CASEID"), normalize_key("hwidx").alias(spec.CHILD_INDEX),
        rescale("hw70", 100.0).alias("haz_score"), rescale("hw1").alias("edad_meses"),
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water, sanitation and wealth codes of each household as labels."""
    df = _raw(spark, data_dir, "hh_services")
    return df.select(
        normalize_key("hhid").alias("HHID"),
        decode("hv201", spec.WATER_LABELS).alias("agua"),
        decode("hv205", spec.SANITATION_LABELS).alias("saneamiento"),
        decode("hv270", spec.WEALTH_LABELS).alias("riqueza"),
    )


def stunting_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stunting label of every child measurement row."""
    haz = rescale("hw70", 100.0)
    return _raw(spark, data_dir, "child_anthro").select(
        normalize_key("caseid").alias("CASEID"), normalize_key("hwidx").alias(spec.CHILD_INDEX),
        haz.alias("haz_score"), stunting_label_col(haz).alias(spec.LABEL),
    )



def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Woman measurements with weight and height both known."""
    df = _raw(spark, data_dir, "woman_anthro").select(
        normalize_key("caseid").alias("CASEID"), sentinel_col("v437").alias("v437"),
        sentinel_col("v438").alias("v438"))
    return columns.complete_cases(df, ["CASEID", "v437", "v438"])


def _first_women(spark, data_dir) -> DataFrame:
    women = read_table(spark, data_dir, "woman_base").select(
        normalize_key("caseid").alias("CASEID"), normalize_key("hhid").alias("HHID"), POS)
    return dedup.first_row_per_key(women, ["CASEID"]).drop(POS)


def child_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child key of every child measurement row, with the mother's household key."""
    children = _raw(spark, data_dir, "child_anthro").select(
        normalize_key("caseid").alias("CASEID"), F.col("hwidx").alias("_idx"))
    df = joins.outer_join(children, _first_women(spark, data_dir), ["CASEID"], "left")
    return df.select(
        "CASEID", normalize_key("_idx").alias(spec.CHILD_INDEX), "HHID",
        child_key_col("HHID", "CASEID", "_idx").alias("LLAVE_NINIO"),
    )


def geo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """District code of each household interview, padded, with its prefixes."""
    codes = geo_code_cols("ubigeo")
    return _raw(spark, data_dir, "hh_base").select(
        normalize_key("hhid").alias("HHID"), *[c.alias(n) for n, c in codes.items()])


def geo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department, province and district labels of each household interview."""
    labels = geo_label_cols("ubigeo")
    return _raw(spark, data_dir, "hh_base").select(
        normalize_key("hhid").alias("HHID"), *[c.alias(n) for n, c in labels.items()])


def age_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each child's age in months written in words."""
    months = rescale("hw1")
    return _raw(spark, data_dir, "child_anthro").select(
        normalize_key("caseid").alias("CASEID"), normalize_key("hwidx").alias(spec.CHILD_INDEX),
        months.alias("edad_meses"), age_text_col(months).alias("edad_texto"))


def namespace_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth history with REC41-prefixed columns and the child index renamed."""
    return clean.namespace_module(_raw(spark, data_dir, "birth_history"), "REC41")


def clean_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child measurement module cleaned, prefixed C44 and cut to one row per child key."""
    m = spec.CHILD_BASE
    cleaned = _public(clean.clean_module(read_table(spark, data_dir, m.table), m.prefix, m.keys))
    return written_table(cleaned, f"{m.table}_clean")


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First member row of each household in file order, cells cleaned."""
    df = clean.blank_to_null_all(read_table(spark, data_dir, "member_anthro"))
    df = clean.normalize_keys(df, ["hhid"])
    return _public(dedup.first_row_per_key(df, ["hhid"]))


def _cleaned(spark, data_dir, table, cols, keys) -> DataFrame:
    df = clean.blank_to_null_all(_raw(spark, data_dir, table).select(*cols))
    df = clean.normalize_keys(df, keys)
    return df.select(*[F.col(c).alias(c.upper()) if c in keys else F.col(c) for c in cols])


def join_inner_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household base and services joined on the household key, repeats multiplied."""
    left = _cleaned(spark, data_dir, "hh_base", ["hhid", "hv025"], ["hhid"])
    right = _cleaned(spark, data_dir, "hh_services", ["hhid", "hv201", "hv205", "hv270"], ["hhid"])
    return left.join(right, "HHID", "inner")


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth records aligned with child measurements on woman key plus child index."""
    births = _cleaned(spark, data_dir, "birth_history", ["caseid", "midx", "m19"], ["caseid", "midx"])
    kids = _cleaned(spark, data_dir, "child_anthro", ["caseid", "hwidx", "hw1", "hw70"], ["caseid", "hwidx"])
    births = births.withColumnRenamed("MIDX", spec.CHILD_INDEX)
    kids = kids.withColumnRenamed("HWIDX", spec.CHILD_INDEX)
    return births.join(kids, ["CASEID", spec.CHILD_INDEX], "inner").select(
        "CASEID", spec.CHILD_INDEX, "m19", "hw1", "hw70")


def join_hierarchy_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children attached to their mothers and, through them, to their households."""
    kids = _cleaned(spark, data_dir, "child_anthro", ["caseid", "hwidx", "hw70"], ["caseid", "hwidx"])
    kids = kids.withColumnRenamed("HWIDX", spec.CHILD_INDEX)
    women = _cleaned(spark, data_dir, "woman_base", ["caseid", "hhid", "v106"], ["caseid", "hhid"])
    homes = _cleaned(spark, data_dir, "hh_base", ["hhid", "hv025"], ["hhid"])
    return kids.join(women, "CASEID").join(homes, "HHID").select(
        "CASEID", spec.CHILD_INDEX, "HHID", "hw70", "v106", "hv025")


def join_hierarchy_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Woman, child and household blocks full-outer joined, every record kept."""
    def block(m: spec.Module, payload):
        df = clean.clean_module(read_table(spark, data_dir, m.table), m.prefix, m.keys)
        return df.select(*[c for c in df.columns if c in ("HHID", "CASEID", spec.CHILD_INDEX)], *payload)

    homes = block(spec.HOUSEHOLD_BASE, ["H0_HV025"])
    women = block(spec.WOMAN_BASE, ["M01_V106"])
    kids = block(spec.CHILD_BASE, ["C44_HW70"])
    wc = joins.outer_join(women, kids, ["CASEID"], "full")
    out = joins.outer_join(homes, wc, ["HHID"], "full")
    return out.select("HHID", "CASEID", spec.CHILD_INDEX, "H0_HV025", "M01_V106", "C44_HW70")


def join_module_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household block: base module left-joined with services and the first member."""
    return _public(unified.household_block(spark, data_dir))


def program_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership flags of every household in any social programme roster."""
    return programs.program_flags(_raw(spark, data_dir, spec.ROSTER_TABLE))


def attach_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme flags of every interviewed household, zeros for non-members."""
    homes = clean.normalize_keys(clean.blank_to_null_all(read_table(spark, data_dir, "hh_base")), ["hhid"])
    homes = dedup.first_row_per_key(homes.select(F.col("hhid").alias("HHID"), POS), ["HHID"]).drop(POS)
    flags = programs.program_flags(_raw(spark, data_dir, spec.ROSTER_TABLE))
    return programs.attach_flags(homes, flags)


def suspect_values(spark: SparkSession, data_dir: str, column: str = "v438", cutoff: float = 2000) -> DataFrame:
    """Frequencies of mother's height values above a cut-off, revealing sentinel codes."""
    x = parse_number(column)
    df = _raw(spark, data_dir, "woman_anthro").select(x.alias("value")).filter(F.col("value") > cutoff)
    return df.groupBy("value").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "value")


def stunting_by_wealth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of measured children stunted per wealth quintile, straight from the modules."""
    kids = read_table(spark, data_dir, "child_anthro").select(
        normalize_key("caseid").alias("CASEID"), normalize_key("hwidx").alias("_idx"),
        rescale("hw70", 100.0).alias("haz"), POS)
    kids = dedup.first_row_per_key(kids, ["CASEID", "_idx"])
    homes = read_table(spark, data_dir, "hh_services").select(
        normalize_key("hhid").alias("HHID"), decode("hv270", spec.WEALTH_LABELS).alias("riqueza"), POS)
    homes = dedup.first_row_per_key(homes, ["HHID"]).drop(POS)
    joined = kids.drop(POS).join(_first_women(spark, data_dir), "CASEID").join(homes, "HHID")
    labelled = joined.select("riqueza", stunting_label_col("haz").alias("y")).filter(
        F.col("y").isNotNull() & F.col("riqueza").isNotNull())
    agg = labelled.groupBy("riqueza").agg(
        F.sum("y").cast("long").alias("cases"), F.count(F.lit(1)).alias("total"))
    return agg.withColumn("rate", F.col("cases") / F.col("total"))



def codebook_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata, variable count and first ten variables of every module codebook."""
    from tallakit.sources.codebooks import codebook_summary as summarize

    return summarize(_raw(spark, data_dir, "codebooks"))
