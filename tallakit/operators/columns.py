"""Column-level table operators: required projections, complete cases, ordering."""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.spec import PREFERRED_ORDER


class MissingColumnsError(ValueError):
    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project exactly ``columns`` in order; fail naming every absent one."""
    require_columns(df, columns)
    return df.select(*[F.col(f"`{c}`") for c in columns])


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null in ``columns`` (only the listed ones that exist count).

    Written as one ``isnotnull`` conjunct per column rather than ``na.drop``,
    so the optimizer can push each check below joins to the side that owns it.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.filter(reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in present]))


def reorder_columns(df: DataFrame, preferred: Sequence[str] = PREFERRED_ORDER) -> DataFrame:
    """Preferred columns first in their order, then the rest in code-point order."""
    lead = [c for c in preferred if c in df.columns]
    rest = sorted(c for c in df.columns if c not in set(lead))
    return df.select(*[F.col(f"`{c}`") for c in lead + rest])
