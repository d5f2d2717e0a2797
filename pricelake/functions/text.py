"""Text column expressions: missing-value tokens, Unicode trimming and title casing.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens a header CSV reader treats as "no value" by default
# (whole field, case-sensitive, no trimming).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The Unicode White_Space characters (tab, line breaks, space, no-break spaces, the
# U+2000-U+200A spaces, separators and ideographic space), stripped from both ends.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Text in which every run of letters is one upper-case letter and then lower-case ones: title
# case already. The four upper-case digraphs have a title case of their own.
_TITLE_CASE = r"^\P{L}*+(?:[\p{Lu}&&[^ǄǇǊǱ]]\p{Ll}*+(?:\P{L}++|\z))*+\z"
# Runs of letters and runs of anything else, in order.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def is_missing(c: Column) -> Column:
    """True when the value is null or exactly one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """The value, or null when it is a missing-value token."""
    return F.when(~is_missing(c), c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(UNICODE_SPACE))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``Crude-oil`` becomes ``Crude-Oil`` and ``k00-0012`` becomes ``K00-0012``. Most names of a
    feed are in title case already and pass after one pattern match; other text is split into
    letter and non-letter runs, each run title-cased on its own.
    """
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1)
    general = F.array_join(F.transform(runs, lambda w: F.initcap(w)), "")
    return F.when(c.rlike(_TITLE_CASE), c).otherwise(general)


def normalize_name(c: Column) -> Column:
    """Silver's commodity name rule: strip Unicode white space, then title case."""
    stripped = strip_space(c)
    return F.when(stripped == "", F.lit("")).otherwise(title_case(stripped))
