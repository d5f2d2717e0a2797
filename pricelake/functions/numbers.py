"""Numeric column expressions: strict price parsing and the two rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation; no thousands separators, suffixes or words.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Largest magnitude a DECIMAL(18,6) price can hold is just below 10^12.
PRICE_LIMIT = 1e12


def parse_number(c: Column) -> Column:
    """Double value of number text, or null when the text is not a plain number.

    ``try_cast`` alone would accept ``1d``, ``2f``, ``inf`` and ``NaN``; the pattern
    guard rejects them first.
    """
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))


def is_storable_price(x: Column) -> Column:
    """A finite number below 10^12 (the DECIMAL(18,6) range); sign not checked."""
    return x.isNotNull() & ~F.isnan(x) & (x < F.lit(PRICE_LIMIT)) & (x > F.lit(-float("inf")))


def round_half_even(x: Column, places: int = 4) -> Column:
    """Round half to even on the scaled double, like NumPy's ``around``."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_like_python(x: Column, places: int = 4) -> Column:
    """Round the exact binary value of the double to ``places`` decimals (Python ``round``).

    ``format_number`` rounds the exact value; its grouping commas are removed before the
    text is read back as a double.
    """
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return F.when(x.isNotNull(), text.try_cast("double"))


def signed_change_text(x: Column) -> Column:
    """Change as signed four-place text; ``0.000`` when the rounded value is zero."""
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        round_like_python(x) == 0, F.lit("0.000")
    ).otherwise(F.format_string("%+.4f", round_like_python(x)))
