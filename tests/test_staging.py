"""Staging rules on hand-built records, and staging laws on the input tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from farebox.plans import clean_layer as cl
from farebox.plans import jobs
from farebox.plans import staging as stg
from farebox.plans.trip_schema import RAW_COLUMNS, STAGING_COLUMNS
from farebox.plans.warehouse_sql import (
    DEDUPE_BY_FINGERPRINT_SQL,
    STAGE_TRIPS_SQL,
    STAGING_REJECTS_SQL,
)
from farebox.sources.trip_files import read_table
from tests.oracle import assert_matches_sql

RAW_SCHEMA = ("vendor_id int, tpep_pickup_datetime timestamp_ntz, "
              "tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
              "ratecode_id bigint, store_and_fwd_flag string, pu_location_id int, "
              "do_location_id int, payment_type bigint, fare_amount double, extra double, "
              "mta_tax double, tip_amount double, tolls_amount double, "
              "improvement_surcharge double, total_amount double, congestion_surcharge double, "
              "airport_fee double, cbd_congestion_fee double, case_name string")

# A valid trip made up for the test; each case below changes only what it names.
BASE = dict(vendor_id=2, tpep_pickup_datetime=dt.datetime(2025, 5, 1, 10, 0),
            tpep_dropoff_datetime=dt.datetime(2025, 5, 1, 10, 15), passenger_count=1.0,
            trip_distance=2.5, ratecode_id=1, store_and_fwd_flag="N", pu_location_id=161,
            do_location_id=237, payment_type=1, fare_amount=12.0, extra=1.0, mta_tax=0.5,
            tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=19.0,
            congestion_surcharge=2.5, airport_fee=0.0, cbd_congestion_fee=0.75)


def _trips(spark, cases):
    """Valid base trips with listed changes; every case gets its own pickup minute."""
    rows = []
    for i, (name, changes) in enumerate(cases):
        r = dict(BASE)
        r["tpep_pickup_datetime"] = BASE["tpep_pickup_datetime"] + dt.timedelta(minutes=i)
        r["tpep_dropoff_datetime"] = BASE["tpep_dropoff_datetime"] + dt.timedelta(minutes=i)
        r.update(changes)
        rows.append(Row(**{c: r[c] for c in RAW_COLUMNS}, case_name=name))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _cleaned(spark, cases):
    df = _trips(spark, cases)
    out = stg.clean_trip_values(df, keep=["case_name"]).withColumn("valid", stg.is_valid_trip())
    return {r["case_name"]: r for r in out.collect()}


def test_value_rules(spark):
    cases = [
        ("pass0", {"passenger_count": 0.0}), ("pass1", {"passenger_count": 1.0}),
        ("pass8", {"passenger_count": 8.0}), ("pass9", {"passenger_count": 9.0}),
        ("pass2.7", {"passenger_count": 2.7}), ("dist0", {"trip_distance": 0.0}),
        ("dist-0.004", {"trip_distance": -0.004}), ("distnan", {"trip_distance": float("nan")}),
        ("rate0", {"ratecode_id": 0}), ("rate99", {"ratecode_id": 99}),
        ("flagY", {"store_and_fwd_flag": " Y "}), ("flagblank", {"store_and_fwd_flag": "  "}),
        ("pay0", {"payment_type": 0}), ("paynull", {"payment_type": None}),
        ("pay7", {"payment_type": 7}), ("farenull", {"fare_amount": None}),
        ("fare-0.004", {"fare_amount": -0.004}), ("fare-0.005", {"fare_amount": -0.005}),
        ("fare1.005", {"fare_amount": 1.005}), ("farenan", {"fare_amount": float("nan")}),
        ("loc0", {"pu_location_id": 0}), ("dolocnull", {"do_location_id": None}),
        ("same", {"tpep_dropoff_datetime": BASE["tpep_pickup_datetime"]}),
        ("tip-1", {"tip_amount": -1.0}),
    ]
    c = _cleaned(spark, cases)
    assert [c[k]["passenger_count"] for k in ("pass0", "pass1", "pass8", "pass9", "pass2.7")] == \
        [None, 1, 8, None, 3]
    assert c["dist0"]["trip_distance"] == Decimal("0.00") and c["dist0"]["valid"]
    assert c["dist-0.004"]["trip_distance"] is None and not c["dist-0.004"]["valid"]
    assert c["distnan"]["trip_distance"] is None and not c["distnan"]["valid"]
    assert (c["rate0"]["rate_code_id"], c["rate99"]["rate_code_id"]) == (None, 99)
    assert (c["flagY"]["store_and_fwd_flag"], c["flagblank"]["store_and_fwd_flag"]) == ("Y", None)
    assert [c[k]["payment_type_id"] for k in ("pay0", "paynull", "pay7")] == [5, 5, 7]
    assert c["farenull"]["fare_amount"] == Decimal("0.00") and c["farenull"]["valid"]
    assert c["fare-0.004"]["fare_amount"] == Decimal("0.00") and c["fare-0.004"]["valid"]
    assert c["fare-0.005"]["fare_amount"] == Decimal("-0.01") and not c["fare-0.005"]["valid"]
    assert c["fare1.005"]["fare_amount"] == Decimal("1.01")
    assert c["farenan"]["fare_amount"] == Decimal("0.00")
    assert not c["loc0"]["valid"] and not c["dolocnull"]["valid"] and not c["same"]["valid"]
    assert c["tip-1"]["valid"] and c["tip-1"]["tip_amount"] == Decimal("-1.00")


def test_copies_collapse_by_raw_tuple(spark):
    cases = [("a", {}), ("a", {}),
             ("flag", {"store_and_fwd_flag": None}), ("flag", {"store_and_fwd_flag": ""}),
             ("pay", {"payment_type": 0}), ("pay", {"payment_type": None})]
    df = _trips(spark, cases)
    # Rows of one case share a pickup minute only if built together; align them.
    df = df.withColumn("tpep_pickup_datetime", F.lit(dt.datetime(2025, 5, 1, 10, 0))
                       .cast("timestamp_ntz")).withColumn(
        "tpep_dropoff_datetime", F.lit(dt.datetime(2025, 5, 1, 10, 15)).cast("timestamp_ntz"))
    staged = stg.stage_trips(df.drop("case_name"))
    # The two 'a' copies are one tuple, the NULL/'' flag pair another; payment 0 and
    # NULL clean to the same values but stay two rows.
    assert staged.count() == 4
    assert staged.select("trip_hash").distinct().count() == 4
    assert sorted(r[0] for r in staged.select("payment_type_id").collect()) == [1, 1, 5, 5]


def test_stage_trips_matches_oracle(spark, tables_dir):
    raw = stg.normalize_source_names(read_table(spark, tables_dir, "yellow_trips")
                                     .drop("source_file"))
    staged = stg.stage_trips(raw)
    assert staged.columns == STAGING_COLUMNS
    assert_matches_sql(staged, tables_dir, STAGE_TRIPS_SQL)
    assert staged.count() == staged.select("trip_hash").distinct().count()


def test_staging_and_rejects_split_distinct_tuples(spark, tables_dir):
    raw = stg.normalize_source_names(read_table(spark, tables_dir, "yellow_trips")
                                     .drop("source_file"))
    distinct = stg.dedupe_by_fingerprint(raw)
    rejects = stg.staging_rejects(raw)
    staged = stg.stage_trips(raw)
    assert distinct.count() == rejects.count() + staged.count()
    assert rejects.join(staged, "trip_hash", "left_semi").count() == 0
    assert_matches_sql(distinct, tables_dir, DEDUPE_BY_FINGERPRINT_SQL)
    assert_matches_sql(rejects, tables_dir, STAGING_REJECTS_SQL)


def test_duplicating_input_leaves_staging_unchanged(spark, tables_dir):
    raw = stg.normalize_source_names(read_table(spark, tables_dir, "yellow_trips")
                                     .drop("source_file"))
    once = stg.stage_trips(raw)
    twice = stg.stage_trips(raw.unionByName(raw))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_filter_period_keeps_december_dropoffs_in_next_year(spark):
    rows = [(dt.date(2025, 12, 31),), (dt.date(2026, 1, 1),), (dt.date(2025, 11, 30),),
            (dt.date(2025, 12, 1),)]
    df = spark.createDataFrame(rows, "trip_date date")
    got = sorted(r[0] for r in stg.filter_period(df, 2025, 12).collect())
    assert got == [dt.date(2025, 12, 1), dt.date(2025, 12, 31)]


def test_only_failing_records_are_grouped_for_rejects(spark, tables_dir):
    raw = stg.normalize_source_names(read_table(spark, tables_dir, "yellow_trips").drop("source_file"))
    plan = stg.staging_rejects(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan.split("Aggregate", 1)[1]


def test_known_tuples_are_left_out(spark, tables_dir):
    raw = stg.normalize_source_names(read_table(spark, tables_dir, "yellow_trips").drop("source_file"))
    staged = stg.stage_trips(raw)
    known = staged.where("pickup_location_id < 100")
    got = stg.stage_trips(raw, known=known)
    rest = staged.where("pickup_location_id >= 100")
    assert got.exceptAll(rest).count() == 0 and rest.exceptAll(got).count() == 0


def test_only_records_with_copies_are_grouped(spark):
    """Made-up trips: equal tuples in different spellings count as copies, all others stay where they are read."""
    at = dt.datetime(2025, 5, 1, 10, 0)
    cases = [("a", {}), ("a", {}), ("zero", {"tip_amount": 0.0}), ("zero", {"tip_amount": -0.0}),
             ("flag", {"store_and_fwd_flag": None}), ("flag", {"store_and_fwd_flag": ""}),
             ("nan", {"passenger_count": float("nan")}), ("nan", {"passenger_count": None}),
             ("one", {"pu_location_id": 7}), ("late", {"do_location_id": 9}), ("bad", {"fare_amount": -1.0})]
    raw = _trips(spark, cases).withColumns({
        "tpep_pickup_datetime": F.lit(at).cast("timestamp_ntz"),
        "tpep_dropoff_datetime": F.lit(at + dt.timedelta(minutes=15)).cast("timestamp_ntz")}).drop("case_name")
    once, others = stg.split_copies(raw, least=0)
    copied = stg.dedupe_by_fingerprint(others)
    assert once.count() == 3 and {r["copies"] for r in copied.collect()} == {2}
    assert stg.split_copies(raw, least=0, most=1) is None and stg.split_copies(raw) is None
    layer = cl.CleanLayer(jobs.new_warehouse(spark, "copies"), 2025)
    cl.write_staging(raw, layer, least_split=0)
    expected, stored = stg.stage_trips(raw, with_copies=True), layer.staging_with_copies()
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
