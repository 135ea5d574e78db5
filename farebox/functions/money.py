"""Decimal money helpers.

Amounts arrive as doubles. Spark's cast of a double to a decimal goes through
the double's decimal text and rounds half away from zero, so ``1.005`` becomes
``1.01`` rather than the ``1.00`` its binary value would give. Means are taken
as an exact decimal ``sum / count`` and rounded once, half away from zero;
Spark's decimal ``avg`` rounds to six places first and can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it fails comparisons and counts as missing."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def missing(c: Column | str, data_type: DataType | None = None) -> Column:
    """True where the value is NULL, or NaN for floating-point columns."""
    c = _col(c)
    if data_type is None or isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def cents(c: Column | str, precision: int = 18) -> Column:
    """Round a number to cents, half away from zero, as ``decimal(precision, 2)``.

    Under ANSI mode a value that does not fit raises instead of turning NULL.
    """
    return _col(c).cast(f"decimal({precision},2)")


def mean_rounded(c: Column | str, precision: int = 12) -> Column:
    """Aggregate: exact mean of a decimal column, rounded half away to 2 places.

    ``sum / count`` on decimals keeps 18 fractional digits, so rounding it to
    cents equals rounding the exact rational mean for any realistic row count.
    """
    c = _col(c)
    return F.round(F.sum(c) / F.count(c), 2).cast(f"decimal({precision},2)")
