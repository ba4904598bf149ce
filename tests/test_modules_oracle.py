"""Module jobs against independent DuckDB statements of the same rules."""

import pytest

from tallakit.plans import modules, modules_sql
from tests.oracle import assert_same, duck

CASES = {
    "stunting_by_wealth": modules_sql.STUNTING_BY_WEALTH_SQL,
    "blank_to_null": modules_sql.BLANK_TO_NULL_SQL,
    "normalize_keys": modules_sql.NORMALIZE_KEYS_SQL,
    "sentinel_to_null": modules_sql.SENTINEL_TO_NULL_SQL,
    "rescale_measures": modules_sql.RESCALE_MEASURES_SQL,
    "decode_labels": modules_sql.DECODE_LABELS_SQL,
    "stunting_label": modules_sql.STUNTING_LABEL_SQL,
    "complete_cases": modules_sql.COMPLETE_CASES_SQL,
    "suspect_values": modules_sql.SUSPECT_VALUES_SQL,
    "join_inner_modules": modules_sql.JOIN_INNER_MODULES_SQL,
    "join_composite_key": modules_sql.JOIN_COMPOSITE_KEY_SQL,
    "join_hierarchy_inner": modules_sql.JOIN_HIERARCHY_INNER_SQL,
    "program_flags": modules_sql.PROGRAM_FLAGS_SQL,
    "attach_flags": modules_sql.ATTACH_FLAGS_SQL,
    "geo_codes": modules_sql.GEO_CODES_SQL,
    "geo_labels": modules_sql.GEO_LABELS_SQL,
    "age_text": modules_sql.AGE_TEXT_SQL,
    "namespace_module": modules_sql.NAMESPACE_MODULE_SQL,
    "clean_module": modules_sql.CLEAN_MODULE_SQL,
    "first_row_per_key": modules_sql.FIRST_ROW_PER_KEY_SQL,
    "child_key": modules_sql.CHILD_KEY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_module_job_matches_sql(spark, any_dir, name):
    df = getattr(modules, name)(spark, any_dir)
    assert_same(df, duck(any_dir), CASES[name])
