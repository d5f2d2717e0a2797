"""Time column expressions: lenient ISO-8601 parsing to UTC wall time, and formats.

Every expression is built from Spark built-ins and does not depend on the session time
zone, except the text formats of zoned timestamps (entry points pin the session to UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then optionally a time after 'T' or a space (seconds and fraction optional),
# then optionally 'Z' or a +hh:mm / -hh:mm / +hhmm / +hh offset. Anything else is rejected.
ISO_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?\z"
)

WHOLE = 2**31 - 1  # a length that no text exceeds

# Text formats of the run clock and of market times.
DATE_FORMAT = "yyyy-MM-dd"
CLOCK_FORMAT = "HH:mm:ss"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
BATCH_FORMAT = "yyyyMMdd_HHmmss"


def _flag(condition: Column) -> Column:
    return condition.cast("int")


def parse_market_time(c: Column) -> Column:
    """UTC wall time (TIMESTAMP_NTZ) of ISO-8601 text, or null.

    A missing time means midnight, a missing offset means UTC. The result is rounded to
    the nearest whole second, halves up. Impossible dates and times, second 60 included,
    give null.

    One pattern match validates the text, so the fields sit at known positions. The built-in
    cast reads the date and time up to the whole second; a fraction or an offset other than
    zero moves it.
    """
    has_time = _flag(F.substring(c, 11, 1).isin("T", " "))
    has_seconds = has_time * _flag(F.substring(c, 17, 1) == ":")
    wall = F.substring(c, F.lit(1), 10 + 6 * has_time + 3 * has_seconds).try_cast("timestamp_ntz")
    signs = F.instr(_after_date(c), "+") + F.instr(_after_date(c), "-")
    still = (F.endswith(c, F.lit("+00:00")) | (signs == 0)) & (F.substring(c, 20, 1) != ".")
    return F.when(c.rlike(ISO_TIME), F.when(still, wall).otherwise(F.timestamp_add("SECOND", _shift(c), wall)))


def _after_date(c: Column) -> Column:
    return F.substring(c, 11, WHOLE)


def _shift(c: Column) -> Column:
    """Seconds from the whole second of the wall time in the text to UTC, rounding included."""
    rest = _after_date(c)
    sign_at = F.greatest(F.instr(rest, "+"), F.instr(rest, "-"))
    digits = F.when(sign_at > 0, F.rpad(F.replace(F.substring(rest, sign_at + 1, F.lit(WHOLE)), F.lit(":")), 4, "0")).otherwise("0000")
    ahead = F.when(F.instr(rest, "-") > 0, -1).otherwise(1)
    offset = ahead * (F.substring(digits, 1, 2).cast("int") * 3600 + F.substring(digits, 3, 2).cast("int") * 60)
    return _flag((F.substring(c, 20, 1) == ".") & (F.substring(c, 21, 1) >= "5")) - offset


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero (negative if earlier)."""
    return F.timestamp_diff("HOUR", start, end)
