"""Typed values from API record fields: metrics, days and the distance rescale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsync.schemas import DISTANCE_RESCALE_DIVISOR, DISTANCE_RESCALE_THRESHOLD

# Text a metric may hold once trimmed: a decimal or exponent number, NaN or
# Infinity, signed or not. Anything else (decimal commas, units, hex) is unreadable.
NUMBER_TEXT = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# First ten characters of a day: four-digit year, month and day possibly unpadded.
DAY_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def strip_spaces(text: Column) -> Column:
    """Drop leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def number_from_stripped(s: Column) -> Column:
    """Read already trimmed text as a double; NULL when it is not a number, NaN or Infinity."""
    lower = F.lower(s)
    negative = lower.startswith("-")
    infinite = lower.endswith("inf") | lower.endswith("infinity")
    return (
        F.when(~s.rlike(NUMBER_TEXT), F.lit(None).cast("double"))
        .when(lower.endswith("nan"), F.lit(float("nan")))
        .when(infinite & negative, F.lit(float("-inf")))
        .when(infinite, F.lit(float("inf")))
        .otherwise(s.try_cast("double"))
    )


def metric_typed(v: Column, t: Column, stripped: Column) -> Column:
    """Value of a chosen metric alias as a double, given its type and (for strings) its trimmed text.

    No chosen alias gives 0.0, a JSON number is taken as is, ``true`` is 1.0 and
    a string is read as a number. Objects, arrays and unreadable text give NULL,
    which marks the record as bad.
    """
    return (
        F.when(v.isNull(), F.lit(0.0))
        .when(t == "BOOLEAN", F.lit(1.0))
        .when(t == "STRING", number_from_stripped(stripped))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(None).cast("double"))
        .otherwise(F.try_variant_get(v, "$", "double"))
    )


def day_from_text(text: Column) -> Column:
    """Read the first ten characters as year-month-day; NULL when not a real calendar day.

    Time of day and offset after the tenth character are cut off, not converted.
    """
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DAY_TEXT), F.try_to_date(head, "yyyy-M-d"))


def rescale_distance(
    km: Column,
    threshold: float = DISTANCE_RESCALE_THRESHOLD,
    divisor: float = DISTANCE_RESCALE_DIVISOR,
) -> Column:
    """Divide a distance once by ``divisor`` when strictly above ``threshold`` (metres to km).

    NaN is never above the threshold.
    """
    return F.when(~F.isnan(km) & (km > F.lit(threshold)), km / F.lit(divisor)).otherwise(km)


def positive(c: Column) -> Column:
    """``c > 0`` where NULL and NaN are never positive."""
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))
