"""Column expressions shared by the operators: cleaning, rounding and name handling."""

from panelcast.functions.columns import (
    clean_name,
    first_last,
    innings_to_decimal,
    last_first_to_first_last,
    nan_to_null,
    nfc,
    round_half_even,
    sanitize_column_name,
    strip_ws,
)

__all__ = [
    "clean_name",
    "first_last",
    "innings_to_decimal",
    "last_first_to_first_last",
    "nan_to_null",
    "nfc",
    "round_half_even",
    "sanitize_column_name",
    "strip_ws",
]
