"""Number parsing with the survey's missing-value rules.

A measure cell is trusted only when it is a plain decimal literal. Spark's own
cast accepts ``NaN``, ``Infinity`` and suffixes such as ``1d``, so the text is
checked against a strict pattern first; the result is never NaN or infinite.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallakit.functions.text import bound, strip_cell
from tallakit.spec import MISSING_CODES

# Optional sign, digits with an optional fraction or a bare fraction, optional exponent.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_WHOLE_CELL = rf"\A{PLAIN_DECIMAL}\z"
_INFINITE = float("inf")


def _number(c) -> Column:
    """Plain decimal text as a double, infinite where it is too large; null for other cells."""
    cell = strip_cell(F.col(c) if isinstance(c, str) else c)
    return F.regexp_extract(cell, _WHOLE_CELL, 0).try_cast("double")


def parse_number(c) -> Column:
    """Plain decimal text as a double; anything else (junk, blank, NaN, overflow) is null."""
    return bound(_number(c), lambda x: F.when(F.abs(x) < F.lit(_INFINITE), x))


def sentinel_to_null(c, codes: Iterable[float] = MISSING_CODES) -> Column:
    """Parse a number and turn the missing-value codes (compared numerically) into null."""
    values = [float(v) for v in codes]
    return bound(_number(c), lambda x: F.when((F.abs(x) < F.lit(_INFINITE)) & ~x.isin(values), x))


def rescale(c, scale: float = 1.0, codes: Iterable[float] = MISSING_CODES) -> Column:
    """Measure in natural units: mask missing codes first, then divide by the implied scale."""
    x = sentinel_to_null(c, codes)
    return x if scale == 1.0 else x / F.lit(float(scale))


def is_whole(x: Column) -> Column:
    return x == F.floor(x)


