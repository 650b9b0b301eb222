"""Value parsers and number formatting as ``Column`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names of the check-in export, Sunday first, and their ordinals 0..6.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# An integer written as text: optional surrounding whitespace, optional sign, decimal digits.
INTEGER_TEXT = "^\\s*[+-]?[0-9]+\\s*$"

# An hour of the check-in export: `H:00` or `HH:00`, H from 0 to 23.
HOUR_TEXT = r"^([01]?[0-9]|2[0-3]):00\z"


def round2(c: Column) -> Column:
    """Round to two decimals, exact ties to the even digit (as NumPy does)."""
    return F.rint(c * 100) / 100


def integer_text(c: Column) -> Column:
    """The integer a text holds, or null when it is not an integer in text."""
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def weekday_index(c: Column) -> Column:
    """0 for `Sun` through 6 for `Sat`; null for anything else (case and spaces matter)."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(WEEKDAYS))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def weekday_name(c: Column) -> Column:
    """Inverse of ``weekday_index``."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), c + 1)


def hour_of_day(c: Column) -> Column:
    """The hour of a `H:00` text as an int, or null when malformed."""
    return F.when(c.rlike(HOUR_TEXT), F.split(c, ":")[0].cast("int"))
