"""Analyses of the warehouse: refunded trips, republished files, taxis in use, expected demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small, join_lookup
from farebox.plans.clean_layer import CleanLayer
from farebox.plans.facts import keyed_fact, year_rows
from farebox.plans.staging import trip_fingerprint, with_raw_columns
from farebox.plans.trip_schema import FACT_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS

CHARGES = RAW_COLUMNS[10:]


def flag_refunded_trips(records: DataFrame, layer: CleanLayer) -> DataFrame:
    """The fact table with ``refunded``: whether a record takes the trip's charge back.

    Such a record equals the trip but for its ten charges, which are negated. Only
    records with a negative total can be refunds, so few are turned around and matched
    by fingerprint.
    """
    refunds = with_raw_columns(records).where(F.col("total_amount") < 0)
    trips = refunds.withColumns({c: -F.col(c) for c in CHARGES})
    taken_back = trips.select(trip_fingerprint(trips).alias("trip_hash")).distinct().withColumn("refunded", F.lit(True))
    # Numbered before the join, while the rows still have their places in the stored table.
    fact = keyed_fact(year_rows(layer.staging(), layer.year), layer.dimensions(), extra=["trip_hash"])
    return (fact.join(broadcast_if_small(taken_back), "trip_hash", "left")
            .select(*FACT_COLUMNS, F.coalesce("refunded", F.lit(False)).alias("refunded")))


def changed_records(loaded: DataFrame, republished: DataFrame) -> DataFrame:
    """Records that two versions of a monthly file hold a different number of times.

    Returns their 20 source values, NaN and an empty flag as null, and how often each
    version holds them.
    """
    def counted(version: DataFrame, column: str) -> DataFrame:
        values = [F.nullif(c, F.lit("")) if t == "string" else F.nanvl(c, F.lit(None)) if t in ("double", "float") else F.col(c)
                  for c, t in with_raw_columns(version).dtypes]
        return with_raw_columns(version).select(
            *[v.alias(name) for v, name in zip(values, SOURCE_COLUMNS, strict=True)],
            *[F.lit(int(column == c)).cast("long").alias(c) for c in ("loaded_records", "republished_records")])
    both = counted(loaded, "loaded_records").unionByName(counted(republished, "republished_records"))
    sums = [F.sum(c).alias(c) for c in ("loaded_records", "republished_records")]
    return both.groupBy(*SOURCE_COLUMNS).agg(*sums).where(F.col("loaded_records") != F.col("republished_records"))


def taxis_in_use(fact: DataFrame, year: int) -> DataFrame:
    """Most trips under way at one moment of each hour of a year, and the first such moment.

    Starts and ends are added up per moment before they are shuffled. Hourly sums give
    how many trips are under way as an hour begins; inside an hour, moments are added up
    in order. No step orders the whole table.
    """
    hour = F.date_trunc("HOUR", "moment").cast("timestamp_ntz")
    started = fact.select(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("started"))
    ended = fact.select(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    start = dt.datetime(year, 1, 1)
    n_hours = (dt.datetime(year + 1, 1, 1) - start).days * 24
    hours = fact.sparkSession.range(n_hours).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz")).alias("moment"), F.lit(0).alias("change"),
        F.lit(0).alias("started"))
    moments = (started.union(ended).union(hours).groupBy("moment")
               .agg(F.sum("change").alias("change"), F.sum("started").alias("started")).withColumn("hour_start", hour))
    # One row per hour: at most as many as the trips' time span has.
    hourly = moments.groupBy("hour_start").agg(F.sum("change").alias("change"), F.sum("started").alias("trips_started"))
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.select("hour_start", "trips_started", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    in_order = Window.partitionBy("hour_start").orderBy("moment")
    level = F.col("before") + F.sum("change").over(in_order)
    wait = F.timestamp_diff("MICROSECOND", F.col("hour_start"), F.col("moment"))
    peaks = (join_lookup(moments.drop("started"), hourly, "hour_start")
             .select("hour_start", "trips_started", level.alias("level"), wait.alias("wait"))
             .groupBy("hour_start", "trips_started").agg(F.max(F.struct("level", -F.col("wait"))).alias("peak")))
    inside = (F.year("hour_start") == year)
    return peaks.where(inside).select(
        "hour_start", F.col("trips_started").cast("long"), F.col("peak.level").cast("long").alias("peak_trips"),
        F.timestamp_add("MICROSECOND", -F.col("peak.col2"), F.col("hour_start")).alias("peak_at"))


def forecast_zone_demand(layer: CleanLayer, month: int, weeks: int = 8) -> DataFrame:
    """Trips per pickup zone and day of a month, beside the number expected from earlier trips.

    The expected number is the zone's daily mean over the last ``weeks`` whole weeks before
    the month, times the weekday's share among all zones' trips of those weeks. Days
    without trips count as zero.
    """
    first = dt.date(layer.year, month, 1)
    end = dt.date(layer.year + month // 12, month % 12 + 1, 1)
    since = first - dt.timedelta(days=7 * weeks)
    date = F.col("trip_date")
    daily = (layer.fact().where((date >= F.lit(since)) & (date < F.lit(end)))
             .groupBy("pickup_location_key", "trip_date").agg(F.count(F.lit(1)).alias("trips")).checkpoint())
    history = daily.where(date < F.lit(first))
    of_zone = history.groupBy("pickup_location_key").agg((F.sum("trips") / (7.0 * weeks)).alias("per_day"))
    total = F.sum(F.sum("trips")).over(Window.partitionBy())  # over seven rows
    of_weekday = history.groupBy(F.weekday("trip_date").alias("weekday")).agg((7.0 * F.sum("trips") / total).alias("share"))
    days = layer.warehouse.spark.range((end - first).days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("trip_date")).withColumn("weekday", F.weekday("trip_date"))
    days = days.join(F.broadcast(of_weekday), "weekday", "left")
    zones = layer.dimension("dim_pickup_location").join(of_zone, "pickup_location_key", "left")
    expected = F.coalesce(F.col("per_day") * F.col("share"), F.lit(0.0))
    # Every zone has each day of the month: at most 31 rows a member.
    calendar = zones.withColumn("day", F.explode(F.array(*[
        F.lit(first + dt.timedelta(days=d)) for d in range((end - first).days)])))
    return (calendar.join(F.broadcast(days), calendar["day"] == days["trip_date"])
            .select("pickup_location_key", "pickup_location_id", "trip_date", expected.alias("forecast"))
            .join(daily, ["pickup_location_key", "trip_date"], "left")
            .select("pickup_location_id", "trip_date", F.coalesce("trips", F.lit(0)).alias("trips"), "forecast"))
