"""Cell-level text cleaning as Spark column expressions.

All functions take and return ``Column`` objects and stay inside the JVM, so
they fuse into whole-stage code generation with the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything Python's str.strip() treats as white space (Unicode White_Space plus the ASCII
# separators 0x1C-0x1F) and the BOM, and the same as a regex class. The class compares a character with those
# beyond Latin-1 only if it lies in their range, which spares nearly all characters most of the comparisons.
WS_CHARACTERS = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                  0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF)))
_LATIN, _OTHERS = ("".join(c for c in WS_CHARACTERS if (c > "\xff") == far) for far in (False, True))
WS = f"[{_LATIN}[{min(_OTHERS)}-{max(_OTHERS)}&&[{_OTHERS}]]]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cell(c) -> Column:
    """Remove every leading and trailing white-space character and BOM."""
    return F.btrim(_col(c), F.lit(WS_CHARACTERS))


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blank_to_null(c) -> Column:
    """Strip a cell; an empty result becomes null. Idempotent."""
    return F.nullif(strip_cell(c), F.lit(""))


def normalize_key(c) -> Column:
    """Key cell: drop BOMs, strip the edges, collapse inner white-space runs to one space."""
    no_bom = F.replace(_col(c), F.lit("\ufeff"), F.lit(""))
    collapsed = F.regexp_replace(strip_cell(no_bom), rf"{WS}+", " ")
    return F.nullif(collapsed, F.lit(""))


def remove_white_space(c) -> Column:
    """Delete every white-space character of a cell."""
    return F.regexp_replace(_col(c), rf"{WS}+", "")


def clean_header(name: str) -> str:
    """Header name without BOM or edge white space (same rule as cells)."""
    import re

    return re.sub(r"^[\s\ufeff]+|[\s\ufeff]+$", "", name.replace("\ufeff", ""))
