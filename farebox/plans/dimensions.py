"""The four trip dimensions, rebuilt in full from staging on each run.

Each dimension holds the distinct non-NULL ids of one staging column, a dense
surrogate key 1..n by ascending id, and a label. Keys can change between
rebuilds; the fact table is rebuilt with them. Pickup and dropoff zones are
separate dimensions, so one zone can have a different key in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.labels import code_label, prefixed_label
from farebox.operators.keys import number_members
from farebox.plans.trip_schema import (
    PAYMENT_FALLBACK,
    PAYMENT_LABELS,
    VENDOR_FALLBACK,
    VENDOR_LABELS,
)


def distinct_members(staging: DataFrame, id_col: str) -> DataFrame:
    """Distinct non-NULL ids of one staging column (a partial aggregate per task)."""
    return staging.select(id_col).where(F.col(id_col).isNotNull()).distinct()


def _dimension(staging: DataFrame, id_col: str, name: str, label) -> DataFrame:
    key_col, id_out, name_col = f"{name}_key", f"{name}_id", f"{name}_name"
    members = distinct_members(staging, id_col).select(F.col(id_col).cast("int").alias(id_out))
    return (number_members(members, id_out, key_col)
            .select(key_col, id_out, label(F.col(id_out)).alias(name_col)))


def dim_vendor(staging: DataFrame) -> DataFrame:
    """``vendor_key, vendor_id, vendor_name``: 1 and 2 are named, others unknown."""
    return _dimension(staging, "vendor_id", "vendor",
                      lambda c: code_label(c, VENDOR_LABELS, VENDOR_FALLBACK))


def dim_payment_type(staging: DataFrame) -> DataFrame:
    """``payment_type_key, payment_type_id, payment_type_name`` over observed codes."""
    return _dimension(staging, "payment_type_id", "payment_type",
                      lambda c: code_label(c, PAYMENT_LABELS, PAYMENT_FALLBACK))


def dim_pickup_location(staging: DataFrame) -> DataFrame:
    """``pickup_location_key, pickup_location_id, pickup_location_name``."""
    return _dimension(staging, "pickup_location_id", "pickup_location",
                      lambda c: prefixed_label(c, "pickup_location_"))


def dim_dropoff_location(staging: DataFrame) -> DataFrame:
    """``dropoff_location_key, dropoff_location_id, dropoff_location_name``."""
    return _dimension(staging, "dropoff_location_id", "dropoff_location",
                      lambda c: prefixed_label(c, "dropoff_location_"))


def all_members(staging: DataFrame) -> DataFrame:
    """``dimension, id``: distinct non-NULL ids of all four dimension columns in one pass.

    One scan of staging and one small shuffle serve all four dimensions;
    each task pre-aggregates, so the exchange holds at most one row per id
    per task.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(col).alias("id"))
                      for name, col in DIMENSION_ID_COLUMNS.items()])
    return (staging.select(F.inline(pairs)).where(F.col("id").isNotNull()).distinct())


DIMENSION_ID_COLUMNS = {
    "dim_vendor": "vendor_id",
    "dim_payment_type": "payment_type_id",
    "dim_pickup_location": "pickup_location_id",
    "dim_dropoff_location": "dropoff_location_id",
}


DIMENSION_BUILDERS = {
    "dim_vendor": dim_vendor,
    "dim_payment_type": dim_payment_type,
    "dim_pickup_location": dim_pickup_location,
    "dim_dropoff_location": dim_dropoff_location,
}
