"""Column expressions shared by every operator.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that landed files use for a missing value, compared exactly.
MISSING_TOKENS = ("NA", "N/A", "null", "NaN", "nan")

# Unicode white space plus the four ASCII separator controls, which
# Python's str.strip also removes.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that statistics skip it, as missing data should."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_missing(c: Column | str, floating: bool) -> Column:
    """True for NULL, and for NaN in a floating column."""
    c = col_of(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def strip_text(c: Column | str) -> Column:
    """Remove all Unicode white space at both ends (``trim`` keeps tabs and NBSP)."""
    return F.regexp_replace(col_of(c).cast("string"), _STRIP_PATTERN, "")


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width``; never truncates and keeps a sign in front."""
    c = col_of(c).cast("string")
    signed = c.startswith("-") | c.startswith("+")
    sign = F.when(signed, F.substring(c, 1, 1)).otherwise(F.lit(""))
    body = F.when(signed, F.substring(c, 2, 1 << 30)).otherwise(c)
    padded = F.concat(sign, F.lpad(body, F.greatest(F.lit(width) - F.length(sign), F.length(body)), "0"))
    return F.when(c.isNull(), None).when(F.length(c) >= width, c).otherwise(padded)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, by scaling; ``-0.0`` becomes ``0.0``."""
    scale = float(10**places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def token_to_null(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Empty text and the missing-value tokens become NULL; other text is kept as is."""
    c = col_of(c)
    return F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def text_to_double(c: Column | str) -> Column:
    """Text to double; empty, token or non-numeric text gives NULL."""
    return token_to_null(c).try_cast("double")


def text_to_bigint(c: Column | str) -> Column:
    """Text to bigint; empty, token or non-integer text gives NULL."""
    return token_to_null(c).try_cast("bigint")


def parse_listing_date(c: Column | str) -> Column:
    """A date written ``YYYY-MM-DD`` or ``Month D, YYYY``; anything else is NULL."""
    c = col_of(c)
    return F.coalesce(
        F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))),
        F.to_date(F.try_to_timestamp(c, F.lit("MMMM d, yyyy"))),
    )


def wall_clock_timestamp(c: Column | str) -> Column:
    """Text to a zone-less timestamp, dropping a trailing offset and keeping wall-clock time.

    ``2024-01-02 09:30:00-05:00`` gives 09:30; a bare date gives midnight.
    """
    text = F.regexp_replace(
        strip_text(c), r"^(.*\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)\s*(?:Z|[+-]\d{2}:?\d{2})$", "$1"
    )
    return token_to_null(text).try_cast("timestamp_ntz")


def strict_timestamp(c: Column | str) -> Column:
    """Text to a zone-less timestamp that fails the job on text it cannot read.

    Empty text is missing, a trailing offset is dropped with the wall-clock
    time kept, and anything else that is not a date or timestamp raises
    under ANSI mode.
    """
    text = F.regexp_replace(
        strip_text(c), r"^(.*\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)\s*(?:Z|[+-]\d{2}:?\d{2})$", "$1"
    )
    return F.nullif(text, F.lit("")).cast("timestamp_ntz")


def strict_number(c: Column | str, dtype: str) -> Column:
    """Text to ``dtype`` (``double`` or ``bigint``); empty text is missing, bad text raises."""
    return F.nullif(col_of(c), F.lit("")).cast(dtype)
