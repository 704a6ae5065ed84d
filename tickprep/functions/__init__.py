"""Column-level helpers: NaN handling, text cleaning, parsing and rounding."""

from tickprep.functions.exprs import (
    MISSING_TOKENS,
    col_of,
    is_missing,
    nan_to_null,
    parse_listing_date,
    round_half_even,
    strict_number,
    strict_timestamp,
    strip_text,
    text_to_bigint,
    text_to_double,
    token_to_null,
    wall_clock_timestamp,
    zero_pad,
)

__all__ = [
    "MISSING_TOKENS",
    "col_of",
    "is_missing",
    "nan_to_null",
    "parse_listing_date",
    "round_half_even",
    "strict_number",
    "strict_timestamp",
    "strip_text",
    "text_to_bigint",
    "text_to_double",
    "token_to_null",
    "wall_clock_timestamp",
    "zero_pad",
]
