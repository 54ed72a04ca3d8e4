"""Scalar column expressions.  All are built-in Spark functions, evaluated in the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that missing has a single representation."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the binary value (as NumPy does).

    Spark's ``round`` and ``bround`` work on the decimal text of the double, so
    1.015 becomes 1.02 there; scaling and ``rint`` keeps 1.01.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nfc(c: Column | str) -> Column:
    """Unicode NFC composition, so decomposed and composed accents compare equal.

    Runs ICU's normaliser, which ships with Spark, through ``java_method``.
    """
    c = F.col(c) if isinstance(c, str) else c
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(composed)


def clean_name(c: Column | str) -> Column:
    """Trimmed, NFC-composed display name; case is kept."""
    return nfc(strip_ws(c))


def last_first_to_first_last(c: Column | str) -> Column:
    """'Last, First' becomes 'First Last' when the name splits on ', ' into exactly two parts;
    otherwise the first part alone is kept ('Doe, Jr., Sam' gives 'Doe')."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, ", ")
    swapped = F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0))
    return F.when(F.size(parts) == 2, swapped).otherwise(F.get(parts, 0))


def first_last(first: Column | str, last: Column | str) -> Column:
    """'first last' from separate columns; NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def innings_to_decimal(c: Column | str) -> Column:
    """Innings in baseball notation (.1 and .2 are one and two outs) as true decimals."""
    c = F.col(c) if isinstance(c, str) else c
    whole = F.floor(c)
    outs = F.rint((c - whole) * F.lit(10.0))
    return whole + outs / F.lit(3.0)


# Character rules for warehouse-safe column names, applied in this order.
_SANITIZE_RULES = [("%", "_pct"), ("/", "_per_"), ("+", "_plus"), ("-", "_"), (" ", "_"),
                   ("(", ""), (")", "")]


def sanitize_column_name(name: str) -> str:
    """Warehouse-safe column name: % -> _pct, / -> _per_, + -> _plus, hyphen and space -> _,
    parentheses removed, and a leading digit gets a leading underscore."""
    out = name
    for old, new in _SANITIZE_RULES:
        out = out.replace(old, new)
    if re.match(r"^[0-9]", out):
        out = "_" + out
    return out


def sanitize_column_expr(c: Column | str) -> Column:
    """The same rules as :func:`sanitize_column_name`, on a string column of names."""
    c = F.col(c) if isinstance(c, str) else c
    out = c
    for old, new in _SANITIZE_RULES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.when(out.rlike("^[0-9]"), F.concat(F.lit("_"), out)).otherwise(out)
