"""The trip fact table: one row per staged trip of the year with a vendor.

Natural ids are swapped for dimension keys with four inner joins against the
stored dimensions (broadcast after a size check). Dimensions are built from
the same staging rows, so every id that remains has a member and the joins
only drop rows without a vendor. ``trip_key`` numbers the rows 1..N with every
key of a month below every key of a later month (see
``farebox.operators.keys.stored_keys``; rows are grouped by pickup date).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import join_lookup
from farebox.operators.keys import DEFAULT_ROWS_PER_BLOCK, stored_keys
from farebox.plans.trip_schema import FACT_COLUMNS, FACT_MEASURES


def year_bounds(year: int):
    """Literal date bounds of a calendar year, ``[start, end)``."""
    return (F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year + 1:04d}-01-01").cast("date"))


def year_rows(staging: DataFrame, year: int) -> DataFrame:
    """Staging rows of ``year`` that have a vendor: the rows the fact table holds."""
    start, end = year_bounds(year)
    return staging.where(F.col("vendor_id").isNotNull()
                         & (F.col("trip_date") >= start) & (F.col("trip_date") < end))


def in_key_order(trips: DataFrame, date: Column | None = None) -> DataFrame:
    """Sort each task's trips as they are to be stored: fact rows of one date follow one another.

    ``date`` is the pickup date (``trip_date`` by default). Trips without a vendor come last.
    """
    date = F.col("trip_date") if date is None else date
    return trips.sortWithinPartitions(F.col("vendor_id").isNull(), date)


def with_dimension_keys(rows: DataFrame, dims: Mapping[str, DataFrame],
                        how: str = "inner") -> DataFrame:
    """Swap the four natural ids for dimension keys (broadcast joins after a size check)."""
    lookups = [
        ("dim_vendor", "vendor"),
        ("dim_payment_type", "payment_type"),
        ("dim_pickup_location", "pickup_location"),
        ("dim_dropoff_location", "dropoff_location"),
    ]
    for table, name in lookups:
        dim = dims[table].select(F.col(f"{name}_id"), F.col(f"{name}_key"))
        rows = join_lookup(rows, dim, f"{name}_id", how)
    return rows


def fact_rows(staging: DataFrame, dims: Mapping[str, DataFrame], year: int) -> DataFrame:
    """Staging rows of ``year`` with a vendor, ids replaced by keys, before numbering."""
    return _project(with_dimension_keys(year_rows(staging, year), dims))


def _project(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    key = ["trip_key"] if "trip_key" in rows.columns else []
    return rows.select(
        *key,
        "trip_hash",
        "trip_date",
        "pickup_datetime",
        "dropoff_datetime",
        "vendor_key",
        "payment_type_key",
        "pickup_location_key",
        "dropoff_location_key",
        F.lit(1).cast("int").alias("trip_count"),
        *[F.col(c).cast("decimal(12,2)").alias(c) for c in FACT_MEASURES],
        *[c for c in extra if c != "trip_hash"],
    )


def fact_trip(staging: DataFrame, dims: Mapping[str, DataFrame], year: int,
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The 15-column fact table of ``year``; a measure that overflows fails the job.

    Rows are numbered first, so the counting passes of the numbering read only
    ``trip_date``, ``trip_hash`` and ``vendor_id`` from staging. Dimension keys
    are attached afterwards with left joins: dimensions hold every id of
    staging, and a member that went missing would show as a NULL key (which
    the audits report) rather than as a silent gap in ``trip_key``.
    """
    return keyed_fact(year_rows(staging, year), dims, rows_per_block)


def keyed_fact(rows: DataFrame, dims: Mapping[str, DataFrame],
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, first_key: int = 1,
               extra: Sequence[str] = ()) -> DataFrame:
    """Number ``rows`` from ``first_key`` by pickup date, then attach dimension keys; ``extra`` columns stay."""
    keyed = stored_keys(rows, "trip_key", "trip_date", "trip_hash", rows_per_block)
    if first_key != 1:
        keyed = keyed.withColumn("trip_key", F.col("trip_key") + F.lit(first_key - 1))
    return _project(with_dimension_keys(keyed, dims, "left"), extra).select(*FACT_COLUMNS, *extra)


def with_trip_month(fact: DataFrame) -> DataFrame:
    """Add ``trip_month`` = month 1..12 of ``trip_date``, the storage partition."""
    return fact.withColumn("trip_month", F.month("trip_date").cast("int"))
