"""The unified table: households, women and children in one mixed-grain table.

Plan shape: each module is cleaned and cut to its first row per key, modules
of one grain are left-joined onto that grain's base module (all on the same
key, so they share one shuffle partitioning), the woman and child blocks are
full-outer joined on the woman key and the household block on the household
key, and programme flags are attached. Rows without a household key are dropped
and each grain is deduplicated on its own key. Typed columns are derived last, so
that they are neither shuffled nor sorted.

Every grain's key holds the household key, so rows that were brought together by
household for the flags stay where they are for the deduplication. Assembled rows are
many times larger than their files; the wide joins therefore get a partition per
``PARTITION_BYTES`` of input, which keeps their sorts in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.functions.codes import decode, stunting_label
from tallakit.functions.keys import child_key, record_level
from tallakit.functions.numeric import rescale
from tallakit.operators.clean import clean_module, module_keys
from tallakit.operators.columns import complete_cases, reorder_columns
from tallakit.operators.dedup import first_row_per_level_key
from tallakit.operators.joins import left_join_fold, outer_join
from tallakit.operators.programs import attach_flags, program_flags
from tallakit.sources.csv import path_bytes
from tallakit.sources.tables import POS, read_table, table_path

POSITIONS = ("_pos_h", "_pos_w", "_pos_c")
PARTITION_BYTES = 2_000_000
LEVEL_KEYS = {
    spec.LEVEL_CHILD: ("HHID", "CASEID", "NINIO_IDX"),
    spec.LEVEL_WOMAN: ("HHID", "CASEID"),
    spec.LEVEL_HOUSEHOLD: ("HHID",),
}


def _module(spark, data_dir, m: spec.Module) -> DataFrame:
    return clean_module(read_table(spark, data_dir, m.table), m.prefix, m.keys)


def build_block(spark: SparkSession, data_dir: str, base: spec.Module,
                modules: tuple[spec.Module, ...], pos_name: str) -> DataFrame:
    """Base module left-joined with the other modules of its grain, all first-row-per-key."""
    base_df = _module(spark, data_dir, base).withColumnRenamed(POS, pos_name)
    joins = []
    for m in modules:
        keys = module_keys(m.keys)
        df = _module(spark, data_dir, m)
        payload = [c for c in df.columns if c.startswith(f"{m.prefix}_")]
        joins.append((df.select(*keys, *payload), keys))
    return left_join_fold(base_df, joins)


def household_block(spark, data_dir) -> DataFrame:
    return build_block(spark, data_dir, spec.HOUSEHOLD_BASE, spec.HOUSEHOLD_MODULES, "_pos_h")


def woman_block(spark, data_dir) -> DataFrame:
    return build_block(spark, data_dir, spec.WOMAN_BASE, spec.WOMAN_MODULES, "_pos_w")


def child_block(spark, data_dir) -> DataFrame:
    return build_block(spark, data_dir, spec.CHILD_BASE, spec.CHILD_MODULES, "_pos_c")


def wide_partitions(spark: SparkSession, data_dir: str) -> int:
    """Partitions for joins of whole rows, from the size of the modules' files."""
    modules = (spec.HOUSEHOLD_BASE, *spec.HOUSEHOLD_MODULES, spec.WOMAN_BASE, *spec.WOMAN_MODULES, spec.CHILD_BASE, *spec.CHILD_MODULES)
    size = sum(path_bytes(spark, table_path(data_dir, m.table)) for m in modules)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)


def assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Woman full-outer child on CASEID, household full-outer that on HHID, flags attached."""
    n = wide_partitions(spark, data_dir)
    women_children = outer_join(woman_block(spark, data_dir), child_block(spark, data_dir), ["CASEID"], "full", n)
    everyone = outer_join(household_block(spark, data_dir), women_children, ["HHID"], "full", n)
    flags = program_flags(read_table(spark, data_dir, spec.ROSTER_TABLE, position=False))
    return attach_flags(everyone.repartition(n, "HHID"), flags)


def with_grain(df: DataFrame) -> DataFrame:
    """Add the child key and the row grain."""
    keyed = df.withColumn("LLAVE_NINIO", child_key("HHID", "CASEID", "NINIO_IDX"))
    return keyed.withColumn("NIVEL_REGISTRO", record_level("LLAVE_NINIO", "CASEID"))


def with_values(df: DataFrame) -> DataFrame:
    """Add typed measures, decoded labels and the stunting label."""
    new = {}
    for m in spec.UNIFIED_MEASURES:
        if m.source in df.columns:
            new[m.name] = rescale(m.source, m.scale)
    for d in spec.UNIFIED_DECODINGS:
        if d.source in df.columns:
            new[d.name] = decode(d.source, d.labels)
    if "haz_score" in new:
        new[spec.LABEL] = stunting_label(new["haz_score"])
    return df.select("*", *[c.alias(n) for n, c in new.items()])


def derive(df: DataFrame) -> DataFrame:
    """Typed measures, decoded labels, the stunting label, the child key and the row grain."""
    return with_grain(with_values(df))


def unified_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled and derived rows before the household-key filter and per-grain dedup."""
    return reorder_columns(derive(assemble(spark, data_dir)))


def dedup_levels(df: DataFrame) -> DataFrame:
    """Each grain deduplicated on its own key; earlier source rows win ties."""
    return first_row_per_level_key(df, "NIVEL_REGISTRO", LEVEL_KEYS, list(POSITIONS))


def unified_table(spark: SparkSession, data_dir: str, keep_positions: bool = False, level: str | None = None) -> DataFrame:
    """The unified table. ``keep_positions`` keeps the source-row positions for ordering.

    ``level`` keeps the rows of one grain. They are chosen before the deduplication, which compares rows of
    one grain only; as their keys are never null, joins needn't keep what matches none of them.
    """
    rows = complete_cases(assemble(spark, data_dir), LEVEL_KEYS[level] if level else ("HHID",))
    rows = with_grain(rows)
    if level:
        rows = rows.filter(F.col("NIVEL_REGISTRO") == level)
    out = reorder_columns(with_values(dedup_levels(rows)))
    return out if keep_positions else out.drop(*POSITIONS)


def public_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]
