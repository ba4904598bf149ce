"""Building blocks for the DuckDB statements that state what some jobs return.

The statements are independent restatements of the jobs' rules in plain SQL
over the module tables, used by the tests to compare the Spark plans with a
second engine. Each helper returns SQL text for one cell rule.
"""

from __future__ import annotations

from tallakit import spec

# RE2 class of Unicode white space (as Python's str.strip) plus the BOM.
WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\pZ\x{FEFF}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def nkey(x: str) -> str:
    return f"nullif(regexp_replace({strip(f'replace({x}, chr(65279), {chr(39)}{chr(39)})')}, '{WS}+', ' ', 'g'), '')"


def num(x: str) -> str:
    s = strip(x)
    v = f"TRY_CAST({s} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') AND NOT isinf({v}) THEN {v} END)"


def sentinel(x: str) -> str:
    codes = ", ".join(str(float(c)) for c in spec.MISSING_CODES)
    v = num(x)
    return f"(CASE WHEN {v} NOT IN ({codes}) THEN {v} END)"


def scaled(x: str, scale: float) -> str:
    return f"({sentinel(x)} / {float(scale)})"


def decode(x: str, labels: dict) -> str:
    whens = " ".join(f"WHEN {float(k)} THEN '{v}'" for k, v in labels.items())
    return f"(CASE {sentinel(x)} {whens} END)"


def label(haz: str) -> str:
    return f"(CASE WHEN {haz} < -2 THEN 1 WHEN {haz} >= -2 THEN 0 END)::INTEGER"


def ordered(table: str, cols: str = "*") -> str:
    """Rows of a table with their file position ``_pos``."""
    return f"(SELECT {cols}, row_number() OVER () AS _pos FROM {table})"
