"""Analyses of the warehouse against brute-force versions on made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.plans import analyses, jobs
from farebox.plans import clean_layer as cl
from farebox.plans.trip_schema import RAW_COLUMNS


@pytest.fixture(scope="module")
def raw(spark, tables_dir):
    return jobs.raw_trips(spark, tables_dir)


@pytest.fixture(scope="module")
def layer(spark, raw):
    return cl.build_clean_layer(raw, jobs.new_warehouse(spark, "analyses"), 2025)


def test_taxis_in_use_equal_counting_every_moment(spark):
    rng = random.Random(8)
    start = dt.datetime(2025, 3, 1)
    trips = []
    for _ in range(300):
        pickup = start + dt.timedelta(minutes=rng.randrange(0, 60 * 30, 10))
        trips.append((pickup, pickup + dt.timedelta(minutes=rng.choice([10, 20, 60, 61, 3000]))))
    trips.append((dt.datetime(2025, 12, 31, 23, 30), dt.datetime(2026, 1, 2)))
    fact = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {r["hour_start"]: tuple(r)[1:] for r in analyses.taxis_in_use(fact, 2025).collect()}
    assert len(found) == 8760 and sum(r[0] for r in found.values()) == len(trips)
    for hour, (started, peak, peak_at) in found.items():
        end = hour + dt.timedelta(hours=1)
        moments = sorted({hour, *(t for trip in trips for t in trip if hour <= t < end)})
        levels = [sum(a <= m < b for a, b in trips) for m in moments]
        assert (started, peak, peak_at) == (sum(hour <= a < end for a, _ in trips), max(levels), moments[levels.index(max(levels))])


def test_refunds_mark_exactly_the_trips_they_take_back(spark, raw):
    disputed = raw.where("payment_type IN (3, 4) AND total_amount > 0").distinct()
    refunds = disputed.withColumns({c: -F.col(c) for c in analyses.CHARGES})
    other_taxi = raw.where("payment_type = 1 AND total_amount > 0").limit(20).withColumns(
        {"vendor_id": F.lit(99), **{c: -F.col(c) for c in analyses.CHARGES}})
    records = raw.union(refunds).union(refunds.limit(5)).union(other_taxi)
    layer = cl.build_clean_layer(records, jobs.new_warehouse(spark, "refunds"), 2025)
    flagged = analyses.flag_refunded_trips(records, layer)
    assert flagged.drop("refunded").exceptAll(layer.fact()).isEmpty() and flagged.count() == layer.fact().count()

    def key(row):
        return tuple(None if v != v or v == "" else v + 0.0 if isinstance(v, float) else v for v in (row[c] for c in RAW_COLUMNS))
    rows = [key(r) for r in records.collect()]
    negated = {(*r[:10], *(None if v is None else -v + 0.0 for v in r[10:])) for r in rows}
    taken_back = {r for r in rows if (r[16] or 0) > 0 and r in negated}
    marked = Counter((r["pickup_datetime"], r["dropoff_datetime"]) for r in flagged.where("refunded").collect())
    staged = {r["trip_hash"] for r in layer.staging().collect()}
    assert sum(marked.values()) <= len(taken_back) and staged
    assert set(marked) <= {(r[1], r[2]) for r in taken_back}
    valid = {(r["pickup_datetime"], r["dropoff_datetime"]) for r in flagged.collect()}
    assert {(r[1], r[2]) for r in taken_back} & valid == set(marked)


def test_changed_records_equal_counting_both_versions(raw):
    later = raw.where("NOT coalesce(pu_location_id = 161, false)").withColumn(
        "tip_amount", F.when(F.col("payment_type") == 2, -1.0).otherwise(F.col("tip_amount")))

    def counts(df):
        return Counter(tuple(None if v != v or v == "" else v for v in r) for r in df.select(*RAW_COLUMNS).collect())
    old, new = counts(raw), counts(later)
    expected = {r: (old[r], new[r]) for r in old.keys() | new.keys() if old[r] != new[r]}
    found = {tuple(r)[:20]: tuple(r)[20:] for r in analyses.changed_records(raw, later).collect()}
    assert found == expected
    assert analyses.changed_records(raw, raw.repartition(3)).isEmpty()


def test_expected_demand_learns_from_earlier_trips_only(spark, raw, layer):
    rows = analyses.forecast_zone_demand(layer, 12).collect()
    zones = {r["pickup_location_id"] for r in layer.dimension("dim_pickup_location").collect()}
    assert {(r["pickup_location_id"], r["trip_date"]) for r in rows} == {
        (z, dt.date(2025, 12, d)) for z in zones for d in range(1, 32)} and len(rows) == 31 * len(zones)
    assert sum(r["trips"] for r in rows) == layer.fact().where("trip_date >= '2025-12-01'").count()
    names = {r["pickup_location_key"]: r["pickup_location_id"] for r in layer.dimension("dim_pickup_location").collect()}
    week = Counter((names[r["pickup_location_key"]], r["trip_date"].weekday()) for r in layer.fact().where(
        "trip_date BETWEEN '2025-11-24' AND '2025-11-30'").collect())
    plain = sum((r["trips"] - week[r["pickup_location_id"], r["trip_date"].weekday()]) ** 2 for r in rows)
    assert sum((r["trips"] - r["forecast"]) ** 2 for r in rows) <= 0.9 * plain
    fewer = raw.where("tpep_pickup_datetime < '2025-12-01' OR pu_location_id % 2 = 0")
    other = cl.build_clean_layer(fewer, jobs.new_warehouse(spark, "fewer"), 2025)
    forecasts = {(r["pickup_location_id"], r["trip_date"]): r["forecast"] for r in rows}
    assert all(forecasts[r["pickup_location_id"], r["trip_date"]] == r["forecast"]
               for r in analyses.forecast_zone_demand(other, 12).collect())
