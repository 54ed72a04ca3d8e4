"""Small builders for the DuckDB reference SQL that states what each job returns.

The reference SQL is written independently of the Spark plans (self-joins
instead of windows, row numbers instead of grouped picks) so that agreement
between the two is evidence rather than repetition.
"""

from __future__ import annotations


def nan_null(col: str) -> str:
    """NaN as NULL.  The value passes through text so that DuckDB cannot fold the test away
    using Parquet statistics, which leave NaN out."""
    return f"CASE WHEN isnan({col}::VARCHAR::DOUBLE) THEN NULL ELSE {col} END"


def nn(col: str, alias: str | None = None) -> str:
    """NaN as NULL, aliased to the column name."""
    return f"{nan_null(col)} AS {alias or col.split('.')[-1]}"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def clean(expr: str) -> str:
    """Trimmed, NFC display name."""
    return f"nfc_normalize({strip(expr)})"


def rhe(expr: str, digits: int) -> str:
    """Round half to even on the binary value."""
    scale = float(10 ** digits)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def last_first(col: str) -> str:
    """'Last, First' -> 'First Last' when there are exactly two parts, else the first part."""
    parts = f"string_split({col}, ', ')"
    return (f"CASE WHEN len({parts}) = 2 THEN {parts}[2] || ' ' || {parts}[1] "
            f"ELSE {parts}[1] END")


def innings(col: str) -> str:
    return f"(floor({col}) + round_even(({col} - floor({col})) * 10.0, 0) / 3.0)"


def with_ctes(*ctes: str, select: str) -> str:
    body = ",\n".join(c.strip().rstrip(",") for c in ctes if c.strip())
    return f"WITH {body}\n{select}"
