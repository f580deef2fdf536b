"""Strict number parsing for logged text fields and index cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lunette.functions.text import strip

# A decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"


def parse_float(col: Column) -> Column:
    """Read text the way Python's float() does, null when it is not a number.

    Accepts surrounding white space, a sign, decimals with an exponent, and
    nan / inf / infinity in any case. A decimal comma is not a number.
    """
    s = strip(col)
    special = F.lower(F.regexp_replace(s, "^[+-]", ""))
    negative = s.startswith("-")
    special_value = (
        F.when(special == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(s.rlike(_SPECIAL_PATTERN), special_value)
        .otherwise(F.lit(None).cast("double"))
    )


def is_float_text(col: Column) -> Column:
    """True when ``parse_float`` gives a value (NaN included)."""
    s = strip(col)
    return F.coalesce(s.rlike(DECIMAL_PATTERN) | s.rlike(_SPECIAL_PATTERN), F.lit(False))


def parse_long(col: Column) -> Column:
    """Base-10 integer after trimming white space, else null."""
    s = strip(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))


def float_text(col: Column) -> Column:
    """Shortest decimal text of a double, as Python prints it; null gives 'None'."""
    return F.coalesce(col.cast("string"), F.lit("None"))
