"""Reports over the fact table and its dimensions.

Summaries by a dimension name first aggregate the fact on the integer key
(partially in each task before the shuffle, so the exchange carries one row
per key per task whatever the fact size), then join the few aggregated rows
to the dimension (broadcast after a size check) and combine them per name,
since several keys can share a name. Means are exact decimal means rounded
half away from zero to 2 places, the same as ``mean_rounded`` on the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import mean_rounded
from farebox.operators.joins import join_lookup


def enrich_with_dimensions(fact: DataFrame, dim_vendor: DataFrame,
                           dim_payment_type: DataFrame) -> DataFrame:
    """Fact rows labelled with vendor and payment names; an unmatched key gives NULL."""
    vendors = dim_vendor.select("vendor_key", "vendor_name")
    payments = dim_payment_type.select("payment_type_key", "payment_type_name")
    joined = join_lookup(join_lookup(fact, vendors, "vendor_key", "left"),
                         payments, "payment_type_key", "left")
    return joined.select("trip_date", "vendor_name", "payment_type_name", "trip_distance",
                         "fare_amount", "tip_amount", "tolls_amount", "total_amount",
                         "trip_duration_minutes")


def _key_totals(fact: DataFrame, keys: list, measures: list[str]) -> DataFrame:
    """Per key: ``__trips`` and the sum and count of each measure."""
    aggs = [F.count(F.lit(1)).alias("__trips")]
    for m in measures:
        aggs += [F.sum(m).alias(f"__sum_{m}"), F.count(m).alias(f"__n_{m}")]
    return fact.groupBy(*keys).agg(*aggs)


def _name_totals(named: DataFrame, names: list[str], trips_as: str,
                 means: dict[str, str]) -> DataFrame:
    """Combine key totals per name: trips, and each measure's rounded mean.

    A sum of sums is cast back to the type of a single sum of a decimal(12,2)
    column, so the division and rounding are those of ``mean_rounded``.
    """
    aggs = [F.sum("__trips").cast("long").alias(trips_as)]
    for m, alias in means.items():
        total = F.sum(f"__sum_{m}").cast("decimal(22,2)")
        aggs.append(F.round(total / F.sum(f"__n_{m}"), 2).cast("decimal(12,2)").alias(alias))
    return named.groupBy(*names).agg(*aggs)


def vendor_summary(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Trips, mean distance and mean total per vendor name, busiest first."""
    totals = _key_totals(fact, ["vendor_key"], ["trip_distance", "total_amount"])
    named = join_lookup(totals, dim_vendor.select("vendor_key", "vendor_name"), "vendor_key",
                        "left")
    return (_name_totals(named, ["vendor_name"], "total_viajes",
                         {"trip_distance": "distancia_promedio",
                          "total_amount": "monto_promedio"})
            .orderBy(F.desc("total_viajes"), F.asc("vendor_name")))


def monthly_vendor_summary(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """The vendor summary split by calendar month of the pickup date."""
    month = F.month("trip_date").cast("int").alias("trip_month")
    totals = _key_totals(fact, [month, "vendor_key"], ["trip_distance", "total_amount"])
    named = join_lookup(totals, dim_vendor.select("vendor_key", "vendor_name"), "vendor_key",
                        "left")
    return (_name_totals(named, ["trip_month", "vendor_name"], "total_viajes",
                         {"trip_distance": "distancia_promedio",
                          "total_amount": "monto_promedio"})
            .orderBy("trip_month", F.desc("total_viajes"), "vendor_name"))


def payment_summary(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Trips and mean total per payment-type name, busiest first."""
    totals = _key_totals(fact, ["payment_type_key"], ["total_amount"])
    named = join_lookup(totals,
                        dim_payment_type.select("payment_type_key", "payment_type_name"),
                        "payment_type_key", "left")
    return (_name_totals(named, ["payment_type_name"], "total_viajes",
                         {"total_amount": "promedio_total"})
            .orderBy(F.desc("total_viajes"), F.asc("payment_type_name")))


def overall_summary(fact: DataFrame) -> DataFrame:
    """One row: trips, summed trip_count, mean distance, total and duration."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_viajes"),
        F.sum("trip_count").cast("long").alias("suma_trip_count"),
        mean_rounded("trip_distance").alias("distancia_promedio"),
        mean_rounded("total_amount").alias("monto_promedio"),
        mean_rounded("trip_duration_minutes").alias("duracion_promedio_min"),
    )


def pickup_location_summary(fact: DataFrame, dim_pickup_location: DataFrame) -> DataFrame:
    """Trips, mean distance and mean total per pickup zone name.

    A hot zone costs nothing extra: each task pre-aggregates its rows before
    the shuffle, so the exchange holds one row per zone per task.
    """
    dim = dim_pickup_location.select("pickup_location_key", "pickup_location_name")
    totals = _key_totals(fact, ["pickup_location_key"], ["trip_distance", "total_amount"])
    named = join_lookup(totals, dim, "pickup_location_key", "inner")
    return _name_totals(named, ["pickup_location_name"], "trips",
                        {"trip_distance": "avg_distance", "total_amount": "avg_total"})


def zone_pair_summary(fact: DataFrame, dim_pickup_location: DataFrame,
                      dim_dropoff_location: DataFrame) -> DataFrame:
    """Trips, mean distance and mean total per (pickup zone, dropoff zone) pair, busiest first.

    The fact rows are aggregated on the two integer zone keys first (partial
    aggregation before the shuffle, so a hot pair costs one row per task);
    only the aggregated pairs, at most one per zone pair, meet the zone names.
    A key with no zone member drops out, as in the pickup-zone summary.
    """
    totals = _key_totals(fact, ["pickup_location_key", "dropoff_location_key"],
                         ["trip_distance", "total_amount"])
    pickups = dim_pickup_location.select("pickup_location_key", "pickup_location_name")
    dropoffs = dim_dropoff_location.select("dropoff_location_key", "dropoff_location_name")
    named = join_lookup(join_lookup(totals, pickups, "pickup_location_key", "inner"),
                        dropoffs, "dropoff_location_key", "inner")
    return (_name_totals(named, ["pickup_location_name", "dropoff_location_name"], "trips",
                         {"trip_distance": "avg_distance", "total_amount": "avg_total"})
            .orderBy(F.desc("trips"), "pickup_location_name", "dropoff_location_name"))


CUBE_MEASURES = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
                 "trip_duration_minutes"]


def trip_cube(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Trips and exact measure sums for every cross of the four dimension names, subtotals included.

    A name that is NULL means all of them. The cube multiplies its input by 16,
    so the fact rows are first summed per combination of keys, and only those
    sums are named and crossed.
    """
    members = ["vendor", "payment_type", "pickup_location", "dropoff_location"]
    totals = fact.groupBy(*[f"{m}_key" for m in members]).agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(f"{c}_sum") for c in CUBE_MEASURES])
    for m in members:
        names = dims[f"dim_{m}"].select(f"{m}_key", f"{m}_name")
        totals = join_lookup(totals, names, f"{m}_key")
    return totals.cube(*[f"{m}_name" for m in members]).agg(
        F.sum("trips").alias("trips"),
        *[F.sum(f"{c}_sum").cast("decimal(22,2)").alias(f"{c}_sum") for c in CUBE_MEASURES])


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips, exact total takings and mean duration per pickup date."""
    return (fact.groupBy("trip_date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(18,2)").alias("total_amount_sum"),
                 mean_rounded("trip_duration_minutes").alias("avg_duration_minutes"))
            .orderBy("trip_date"))


def fact_sample_rows(fact: DataFrame, n: int = 20) -> DataFrame:
    """A preview of ``n`` fact rows with keys and main measures (the first ``n`` keys)."""
    return (fact.where(F.col("trip_key") <= n)
            .select("trip_key", "trip_date", "pickup_datetime", "dropoff_datetime", "vendor_key",
                    "payment_type_key", "pickup_location_key", "dropoff_location_key",
                    "trip_count", "trip_distance", "total_amount")
            .orderBy("trip_key"))
