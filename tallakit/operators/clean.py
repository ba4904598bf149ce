"""Module cleaning: blank cells, key normalization, column namespaces.

Every step is one ``select`` over the whole module, so a module with
thousands of columns still becomes one projection in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.functions.text import blank_to_null, normalize_key
from tallakit.operators.dedup import first_row_per_key
from tallakit.sources.tables import POS
from tallakit.spec import CHILD_INDEX, CHILD_INDEX_COLUMNS, KEY_COLUMNS, SHARED_COLUMNS


def _internal(c: str) -> bool:
    return c.startswith("_")


def blank_to_null_all(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip every text cell (all Unicode white space and BOM); empty cells become null."""
    wanted = set(columns) if columns is not None else {
        c for c, t in df.dtypes if t == "string" and not _internal(c)
    }
    return df.select(*[blank_to_null(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def normalize_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Normalize key columns (BOM, edges, inner white-space runs); other columns untouched."""
    wanted = {k.lower() for k in keys}
    return df.select(*[normalize_key(c).alias(c) if c.lower() in wanted else F.col(c) for c in df.columns])


def namespace_module(
    df: DataFrame,
    prefix: str,
    key_columns: Sequence[str] = KEY_COLUMNS,
    child_index: Sequence[str] = CHILD_INDEX_COLUMNS,
    shared: Sequence[str] = SHARED_COLUMNS,
) -> DataFrame:
    """Prefix non-key columns with ``PREFIX_``, upper-case keys, rename the child index.

    Shared administrative columns are dropped; internal columns (leading
    underscore, such as the file position) pass through.
    """
    out, seen = [], set()
    for c in df.columns:
        lc = c.lower()
        if _internal(c):
            name = c
        elif lc in shared:
            continue
        elif lc in child_index:
            name = CHILD_INDEX
        elif lc in key_columns:
            name = c.upper()
        else:
            name = f"{prefix}_{c.upper()}"
        if name.lower() in seen:
            raise ValueError(f"column name clash after namespacing: {name}")
        seen.add(name.lower())
        out.append(F.col(f"`{c}`").alias(name))
    return df.select(*out)


def module_keys(keys: Sequence[str]) -> list[str]:
    """Key names after namespacing (upper case, child index as NINIO_IDX)."""
    return [CHILD_INDEX if k.lower() in CHILD_INDEX_COLUMNS else k.upper() for k in keys]


def clean_rows(df: DataFrame, prefix: str) -> DataFrame:
    """Blank cells to null, normalize keys, namespace. Every row stays, so this also works on a stream."""
    present_keys = [c for c in df.columns if c.lower() in KEY_COLUMNS]
    return namespace_module(normalize_keys(blank_to_null_all(df), present_keys), prefix)


def clean_module(df: DataFrame, prefix: str, keys: Sequence[str], order: str = POS) -> DataFrame:
    """Clean the rows, then keep the first row per key.

    Rows with a null key form one key value like any other.
    """
    return first_row_per_key(clean_rows(df, prefix), module_keys(keys), order)
