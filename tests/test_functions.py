"""Column helpers: names, cents, elapsed minutes, fingerprints, labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farebox.functions import (
    cents,
    code_label,
    fingerprint,
    mean_rounded,
    minutes_between,
    normalize_column_name,
    normalized_names,
    prefixed_label,
)


@pytest.mark.parametrize("name, expected", [
    ("VendorID", "vendor_id"),
    ("PULocationID", "pu_location_id"),
    ("RatecodeID", "ratecode_id"),
    ("Airport_fee", "airport_fee"),
    ("tpep_pickup_datetime", "tpep_pickup_datetime"),
    ("Trip Distance (mi)", "trip_distance_mi"),
    ("HTTPResponse2Code", "http_response2_code"),
    ("año", "a_o"),
    ("  __Already__snake__  ", "already_snake"),
    ("ABcDEf", "a_bc_d_ef"),
])
def test_normalize_column_name(name, expected):
    assert normalize_column_name(name) == expected


def test_normalized_names_reject_collisions():
    with pytest.raises(ValueError, match="VendorID"):
        normalized_names(["VendorID", "vendor_id"])


def test_cents_round_half_away_from_decimal_text(spark):
    values = [1.005, -1.005, 2.675, 1.0049999999999997, 0.125, 1e-5, -0.004, 1e11]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(cents("v")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), Decimal("1.00"),
                   Decimal("0.13"), Decimal("0.00"), Decimal("0.00"), Decimal("100000000000.00")]


def test_cents_overflow_raises(spark):
    df = spark.createDataFrame([(1e11,)], "v double")
    with pytest.raises(Exception):
        df.select(cents("v", precision=12)).collect()


def test_minutes_between_is_wall_clock_in_any_zone(spark):
    rows = [(dt.datetime(2025, 3, 9, 1, 50), dt.datetime(2025, 3, 9, 3, 10)),
            (dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2025, 1, 1, 0, 0, 0, 100000)),
            (dt.datetime(2025, 1, 1, 0, 1, 0), dt.datetime(2025, 1, 1, 0, 0, 0)),
            (dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2025, 1, 1, 0, 0, 27)),
            (None, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
            assert got == [Decimal("80.00"), Decimal("0.00"), Decimal("-1.00"),
                           Decimal("0.45"), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_minutes_between_rounds_half_away(spark):
    # 0.3 s is 0.005 minutes exactly; 0.9 s is 0.015.
    rows = [(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 0, 300000)),
            (dt.datetime(2025, 1, 1, 0, 0, 0, 300000), dt.datetime(2025, 1, 1)),
            (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 0, 900000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.02")]


def test_fingerprint_equal_exactly_for_equal_values(spark):
    rows = [(1, None, 2.5), (1, "", 2.5), (1, " ", 2.5), (1, None, 2.50), (2, None, 2.5)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    hashes = [r[0] for r in df.select(fingerprint(["a", "b", "c"])).collect()]
    assert hashes[0] == hashes[1] == hashes[3]
    assert len({hashes[0], hashes[2], hashes[4]}) == 3


def test_mean_rounded_is_exact_then_half_away(spark):
    # A true mean of 0.00499975 rounds to 0.00; a mean of exactly 0.005 to 0.01.
    low = [(Decimal("0.01"),)] * 19999 + [(Decimal("0.00"),)] * 20001
    df = spark.createDataFrame(low, "x decimal(12,2)")
    assert df.agg(mean_rounded("x")).first()[0] == Decimal("0.00")
    half = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "x decimal(12,2)")
    assert half.agg(mean_rounded("x")).first()[0] == Decimal("0.01")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "x decimal(12,2)")
    assert neg.agg(mean_rounded("x")).first()[0] == Decimal("-0.01")


def test_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (7,), (None,)], "c int")
    got = [r[0] for r in df.select(code_label("c", {1: "one", 2: "two"}, "other")).collect()]
    assert got == ["one", "two", "other", "other"]
    assert df.select(prefixed_label("c", "zone_")).first()[0] == "zone_1"
