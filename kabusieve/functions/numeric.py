"""Numeric text handling and guarded arithmetic.

Filings carry numbers as text: blanks, nulls, ``nan`` and junk occur.  The
screens treat every unreadable value as zero, so conversion never yields null
or NaN.  Divisions are guarded: a zero or missing divisor gives null rather
than an infinity, NaN or an ANSI error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Tokens that quote text files use for a missing value.
NULL_TOKENS = ["", "NULL", "null", "N/A", "n/a", "NaN"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_zero(c, compat: bool = False) -> Column:
    """Text to double; empty, null, ``nan`` and unparseable text become 0.0.

    ``compat=True`` reproduces a legacy cleanup that replaced the empty
    pattern with ``0`` at every position before parsing, so ``"123.45"``
    reads as 102030.0405 and ``"-12.5"`` as 0.0.
    """
    if compat:
        legacy = F.regexp_replace(_col(c), "", "0").try_cast("double")
        return F.coalesce(F.nanvl(legacy, F.lit(0.0)), F.lit(0.0))
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")).otherwise(F.lit(0.0))


def null_tokens_to_null(c, tokens=NULL_TOKENS) -> Column:
    """Null when the text is one of the missing-value spellings."""
    col = _col(c)
    return F.when(~col.isin(*tokens), col)


def without_commas(c) -> Column:
    """Drop every thousands separator, e.g. ``1,234,567`` -> ``1234567``."""
    return F.regexp_replace(_col(c), ",", "")


def ratio(numerator, denominator, compat: bool = False) -> Column:
    """numerator / denominator, null when the divisor is 0 or null.

    ``compat=True`` gives IEEE results instead: x/0 is an infinity with the
    sign of x, 0/0 is NaN (both of which pass a ``>`` threshold test).
    """
    num, den = _col(numerator), _col(denominator)
    if compat:
        inf = F.lit(float("inf"))
        return (F.when(den == 0, F.when(num > 0, inf).when(num < 0, -inf).when(num == 0, F.lit(float("nan"))))
                .otherwise(F.try_divide(num, den)))
    return F.when(den != 0, F.try_divide(num, den))


def growth(current, previous, compat: bool = False) -> Column:
    """current / previous - 1 as a fraction, null for a 0 or missing base."""
    return ratio(current, previous, compat) - F.lit(1.0)
