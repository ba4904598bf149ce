"""Record keys: the child key and the grain of an assembled row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallakit.functions.text import _col, normalize_key, remove_white_space, strip_cell
from tallakit.spec import LEVEL_CHILD, LEVEL_HOUSEHOLD, LEVEL_WOMAN


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit("")) & (F.lower(c) != F.lit("nan"))


def child_key(hhid, caseid, index) -> Column:
    """``<household>-<mother's line>-<child index>``, or null when any part is missing.

    The household part is the key without white space, the line is the last
    token of the normalized woman key, and an index spelled ``nan`` counts as missing.
    """
    h = remove_white_space(_col(hhid))
    line = F.substring_index(normalize_key(_col(caseid)), " ", -1)
    i = strip_cell(_col(index))
    return F.when((h != "") & (line != "") & _present(i), F.concat_ws("-", h, line, i))


def record_level(llave, caseid) -> Column:
    """``nino`` for a row with a child key, ``mujer`` for a woman without one, else ``hogar``."""
    case = strip_cell(_col(caseid))
    return (
        F.when(_col(llave).isNotNull(), F.lit(LEVEL_CHILD))
        .when(_present(case), F.lit(LEVEL_WOMAN))
        .otherwise(F.lit(LEVEL_HOUSEHOLD))
    )
