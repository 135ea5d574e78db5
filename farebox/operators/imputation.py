"""Upper-median imputation.

The upper median of a column is the value at 0-based index ``floor(n/2)`` of
its ``n`` non-missing values sorted ascending, copies counted (NaN counts as
missing). For 1, 2, 3, 4 it is 3.

``upper_medians`` finds it exactly without sorting a column. It keeps a range of values
that holds the wanted rank and narrows it: approximate percentiles cut the range into
slots around the rank, one partial aggregate counts the values of each slot, and the slot
with the rank becomes the next range. It ends when a range holds a single value. A bad
approximation only makes a slot larger and costs another pass. All columns are narrowed
together, and only a few counts per column reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farebox.functions.money import nan_to_null

DEFAULT_ACCURACY = 10_000
# Slots end this many times the accuracy's error away from the wanted rank.
SLOT_STEPS = (1, 8, 64, 512)


def _value(df: DataFrame, column: str) -> Column:
    """A column as double, NaN as NULL."""
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return nan_to_null(F.col(column)).cast("double")
    return F.col(column).cast("double")


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value`` (double, NaN as NULL) for every row and column."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _value(df, c).alias("value")) for c in columns])))


@dataclass
class _Range:
    """The values of a column from ``low`` to ``high``, both included."""

    low: float
    high: float
    rank: int  # of the wanted value among those in the range
    count: int

    def holds(self, value: Column) -> Column:
        return (value >= self.low) & (value <= self.high)


def _slot_ends(df: DataFrame, ranges: dict[str, _Range], accuracy: int) -> dict[str, list[float]]:
    """Approximate percentiles on both sides of each column's wanted rank."""
    aggregates = []
    for c, r in ranges.items():
        share = (r.rank + 0.5) / r.count
        wanted = sorted({min(1.0, max(0.0, share + side * step / accuracy)) for step in SLOT_STEPS for side in (-1, 1)})
        value = _value(df, c)
        aggregates.append(F.percentile_approx(F.when(r.holds(value), value), wanted, accuracy).alias(c))
    return {c: sorted(set(ends)) for c, ends in zip(ranges, df.agg(*aggregates).first(), strict=True)}


def _narrow(df: DataFrame, ranges: dict[str, _Range], accuracy: int) -> dict[str, _Range]:
    """The slot of each range that holds the wanted rank."""
    slots = []
    for c, ends in _slot_ends(df, ranges, accuracy).items():
        value = _value(df, c)
        # Odd slots hold the values equal to one end, even ones those in between.
        slot = sum(((value > e).cast("int") + (value >= e).cast("int") for e in ends), F.lit(0))
        slots.append(F.struct(F.lit(c).alias("column_name"), F.when(ranges[c].holds(value), slot).alias("slot"),
                              value.alias("value")))
    counts = (df.select(F.inline(F.array(*slots))).where(F.col("slot").isNotNull()).groupBy("column_name", "slot")
              .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    found: dict[str, _Range] = {}
    passed = dict.fromkeys(ranges, 0)
    for r in sorted(counts.collect(), key=lambda r: r["slot"]):
        c = r["column_name"]
        if passed[c] <= ranges[c].rank < passed[c] + r["n"]:
            found[c] = _Range(r["low"], r["high"], ranges[c].rank - passed[c], r["n"])
        passed[c] += r["n"]
    return found


def upper_medians(df: DataFrame, columns: Sequence[str],
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``column_name, fill_value, missing_count`` with the exact upper median of each column.

    ``fill_value`` is NULL for a column with no present value.
    """
    sizes = df.agg(F.count(F.lit(1)), *[F.count(_value(df, c)) for c in columns]).first()
    present = dict(zip(columns, sizes[1:], strict=True))
    ranges = {c: _Range(float("-inf"), float("inf"), n // 2, n) for c, n in present.items() if n}
    medians: dict[str, float] = {}
    while ranges:
        ranges = _narrow(df, ranges, accuracy)
        medians |= {c: r.low for c, r in ranges.items() if r.low == r.high}
        ranges = {c: r for c, r in ranges.items() if c not in medians}
    return df.sparkSession.createDataFrame(
        [(c, medians.get(c), sizes[0] - present[c]) for c in columns],
        "column_name string, fill_value double, missing_count bigint")


def approx_upper_medians(df: DataFrame, columns: Sequence[str],
                         accuracy: int = 10_000) -> DataFrame:
    """``column_name, fill_value, missing_count`` with a median within ``n / accuracy`` ranks."""
    values = _long_values(df, columns)
    return values.groupBy("column_name").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("fill_value"),
        F.count_if(F.col("value").isNull()).cast("long").alias("missing_count"))


def fill_values(medians: DataFrame) -> dict[str, float]:
    """Fill value per column from an ``upper_medians`` frame (a row per column).

    A column with no present value has no median and is an error naming it.
    """
    out = {}
    for r in medians.collect():
        if r["fill_value"] is None:
            raise ValueError(f"column {r['column_name']!r} has no present value to take a median of")
        out[r["column_name"]] = r["fill_value"]
    return out


def impute(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace missing values (NULL or NaN) of the given columns, keeping each column's type."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name in fills:
            value = nan_to_null(name) if isinstance(field.dataType, (DoubleType, FloatType)) \
                else F.col(name)
            fill = F.lit(fills[name]).cast(field.dataType)
            cols.append(F.coalesce(value, fill).cast(field.dataType).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
