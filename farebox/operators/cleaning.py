"""Value rules that clean one column each.

Each rule is a Column -> Column function so a whole cleaning step is a single
``select`` that Spark compiles into one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.money import cents


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Integer value of a number; fractions round half to even before the cast."""
    return F.bround(_col(c)).cast("int")


def null_outside_range(c: Column | str, low: int, high: int) -> Column:
    """Keep an integer value within ``[low, high]``, otherwise NULL."""
    c = _col(c)
    return F.when(c.between(low, high), to_int(c))


def non_negative_cents(c: Column | str) -> Column:
    """Round a measure to cents if it is >= 0 (tested before rounding), else NULL."""
    c = _col(c)
    return F.when(c >= 0, cents(c))


def positive_or_null(c: Column | str) -> Column:
    """Keep an id greater than zero, otherwise NULL."""
    c = _col(c)
    return F.when(c > 0, to_int(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def positive_or_default(c: Column | str, default: int) -> Column:
    """Keep a code greater than zero; NULL or non-positive becomes ``default``."""
    c = _col(c)
    return F.when(c > 0, to_int(c)).otherwise(F.lit(default))


def zero_filled_cents(c: Column | str) -> Column:
    """NULL becomes 0, then the value rounds to cents."""
    return cents(F.coalesce(_col(c), F.lit(0)))
