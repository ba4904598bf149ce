"""Code-list decoding and the stunting label."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallakit.functions.numeric import sentinel_to_null
from tallakit.spec import STUNTING_CUTOFF


def code_map(labels: dict) -> Column:
    """Literal map<double, string> of a code list."""
    return F.create_map(*chain.from_iterable((F.lit(float(k)), F.lit(v)) for k, v in labels.items()))


def decode(c, labels: dict) -> Column:
    """Label of a coded cell. Missing-value codes and unlisted codes give null."""
    return F.try_element_at(code_map(labels), sentinel_to_null(c))


def stunting_label(haz) -> Column:
    """1 when the height-for-age z-score is strictly below -2, 0 otherwise, null when unknown."""
    z = F.col(haz) if isinstance(haz, str) else haz
    return (z < F.lit(STUNTING_CUTOFF)).cast("int")
