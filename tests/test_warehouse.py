"""The clean layer end to end: oracle comparisons, laws and audits that find planted faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import audits as audit_ops
from farebox.plans import jobs
from farebox.plans import warehouse_sql as W
from farebox.plans.audits import check_foreign_keys, check_not_null, check_unique
from farebox.plans.facts import fact_trip
from farebox.plans.raw_load import replay_raw_load
from farebox.plans.refresh import refresh_period
from farebox.plans.staging import stage_trips
from farebox.plans.warehouse import build_clean_layer_from_raw
from farebox.sources.landing import LandingArea
from farebox.sources.raw_layer import RawLayer
from farebox.sources.trip_files import file_name
from farebox.workspace import fresh_dir
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def layer(spark, tables_dir):
    return jobs.clean_layer_from_trips(spark, tables_dir)


@pytest.mark.parametrize("table, sql", [
    ("dim_vendor", W.DIM_VENDOR_SQL),
    ("dim_payment_type", W.DIM_PAYMENT_TYPE_SQL),
    ("dim_pickup_location", W.DIM_PICKUP_LOCATION_SQL),
    ("dim_dropoff_location", W.DIM_DROPOFF_LOCATION_SQL),
])
def test_dimensions_match_oracle(layer, tables_dir, table, sql):
    assert_matches_sql(layer.dimension(table), tables_dir, sql)


def test_fact_matches_oracle(layer, tables_dir):
    assert_matches_sql(layer.fact(), tables_dir, W.FACT_TRIP_SQL)


def test_fact_laws(layer):
    fact = layer.fact()
    staging = layer.staging()
    n = fact.count()
    assert fact.agg(F.sum("trip_count")).first()[0] == n
    expected = staging.where(F.col("vendor_id").isNotNull()
                             & (F.year("trip_date") == 2025)).count()
    assert n == expected
    keys = fact.agg(F.min("trip_key"), F.max("trip_key"), F.countDistinct("trip_key")).first()
    assert tuple(keys) == (1, n, n)


def test_reports_match_oracle(spark, layer, tables_dir):
    from farebox.plans import reports
    assert_matches_sql(reports.vendor_summary(layer.fact(), layer.dimension("dim_vendor")),
                       tables_dir, W.VENDOR_SUMMARY_SQL)
    assert_matches_sql(reports.overall_summary(layer.fact()), tables_dir, W.OVERALL_SUMMARY_SQL)
    assert_matches_sql(reports.daily_trip_summary(layer.fact()), tables_dir,
                       W.DAILY_TRIP_SUMMARY_SQL)
    assert_matches_sql(reports.zone_pair_summary(layer.fact(),
                                                 layer.dimension("dim_pickup_location"),
                                                 layer.dimension("dim_dropoff_location")),
                       tables_dir, W.ZONE_PAIR_SUMMARY_SQL)
    rows = reports.vendor_summary(layer.fact(), layer.dimension("dim_vendor")).collect()
    assert [r["total_viajes"] for r in rows] == sorted((r["total_viajes"] for r in rows),
                                                       reverse=True)


def test_audits_pass_on_a_sound_build(layer):
    assert check_unique(layer).count() == 0
    assert check_not_null(layer).where("null_count > 0").count() == 0
    assert check_foreign_keys(layer).where("orphan_count > 0").count() == 0


def test_audits_find_planted_faults(spark, layer):
    fact = layer.fact()
    doubled = fact.unionByName(fact.where("trip_key = 1"))
    assert audit_ops.check_unique(doubled, "fact_trip", ["trip_key"]).first()["key_value"] == "1"
    nulled = fact.withColumn("payment_type_key",
                             F.when(F.col("trip_key") == 2, None)
                             .otherwise(F.col("payment_type_key")))
    counts = audit_ops.check_not_null(nulled, "fact_trip", ["payment_type_key"]).first()
    assert counts["null_count"] == 1
    orphaned = fact.withColumn("vendor_key", F.when(F.col("trip_key") <= 3, 999)
                               .otherwise(F.col("vendor_key")))
    found = audit_ops.check_foreign_keys(orphaned, {
        "vendor_key": ("dim_vendor", layer.dimension("dim_vendor")),
        "payment_type_key": ("dim_payment_type", layer.dimension("dim_payment_type"))})
    assert [tuple(r) for r in found.collect()] == [("vendor_key", "dim_vendor", 3), ("payment_type_key", "dim_payment_type", 0)]


def test_refresh_equals_rebuild(spark, tables_dir):
    published = jobs.published_files(spark, tables_dir)
    raw = RawLayer(spark, fresh_dir(spark, "raw-refresh"))
    from farebox.plans.raw_load import load_files
    files = [file_name("yellow", 2025, m) for m in range(1, 13)]
    load_files(raw, published, 2025, files, "2026-01-01 00:00:00")
    layer = build_clean_layer_from_raw(raw, jobs.new_warehouse(spark, "clean"), 2025)
    march = file_name("yellow", 2025, 3)
    trips = published.stacked[2025]
    # Republish March without its pickups in zone 161 (rows made up from the input tables).
    republished = trips.where((F.col("source_file") == march)
                              & ~F.coalesce(F.col("PULocationID") == 161, F.lit(False)))
    refresh_period(raw, layer, 3, republished, published.catalogue, "2026-02-01 00:00:00")
    changed = trips.where((F.col("source_file") != march)).unionByName(republished)
    expected = stage_trips(jobs.stg.normalize_source_names(changed.drop("source_file")))
    got = layer.staging()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rebuilt = build_clean_layer_from_raw(raw, jobs.new_warehouse(spark, "rebuilt"), 2025)
    a, b = layer.fact(), rebuilt.fact()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_keeps_tuples_still_copied_in_another_month(spark, tables_dir):
    from farebox.plans.raw_load import load_files, with_lineage
    published = jobs.published_files(spark, tables_dir)
    raw = RawLayer(spark, fresh_dir(spark, "raw-refresh"))
    load_files(raw, published, 2025, [file_name("yellow", 2025, m) for m in range(1, 13)],
               "2026-01-01 00:00:00")
    march, april = file_name("yellow", 2025, 3), file_name("yellow", 2025, 4)
    trips = published.stacked[2025]
    in_161 = F.coalesce(F.col("PULocationID") == 161, F.lit(False))
    # Made-up copies: March's zone-161 records filed once more in April.
    copies = trips.where((F.col("source_file") == march) & in_161)
    assert copies.count() > 0
    april_rows = trips.where(F.col("source_file") == april).unionByName(
        copies.withColumn("source_file", F.lit(april)))
    raw.write_periods(with_lineage(april_rows, published.catalogue, "2026-01-01 00:00:00"))
    layer = build_clean_layer_from_raw(raw, jobs.new_warehouse(spark, "clean"), 2025)
    republished = trips.where((F.col("source_file") == march) & ~in_161)
    refresh_period(raw, layer, 3, republished, published.catalogue, "2026-02-01 00:00:00")

    rebuilt = build_clean_layer_from_raw(raw, jobs.new_warehouse(spark, "rebuilt"), 2025)
    for a, b in ((layer.staging(), rebuilt.staging()), (layer.fact(), rebuilt.fact())):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = stage_trips(jobs.stg.normalize_source_names(copies.drop("source_file")))
    assert kept.count() > 0
    assert kept.join(layer.staging(), "trip_hash", "left_anti").count() == 0


def test_a_build_without_months_fails_before_it_writes(spark, tables_dir):
    for months in ([], [1, 13]):
        with pytest.raises(ValueError):
            jobs._build_warehouse(spark, tables_dir, months=months)


def test_a_failed_hook_runs_again_on_a_rerun(spark, tables_dir, tmp_path):
    raw, landing = RawLayer(spark, f"{tmp_path}/raw"), LandingArea(spark, f"{tmp_path}/landing")
    request = spark.createDataFrame(
        [(5, dt.datetime(2025, 2, 1), "yellow", 2025, [1], False, None)],
        "request_id bigint, requested_at timestamp_ntz, dataset string, year int, "
        "months array<int>, force_download boolean, batch_size int")
    built = []

    def build(request_id):
        built.append(request_id)
        if len(built) == 1:
            raise RuntimeError("the build fails once")
    published = jobs.published_files(spark, tables_dir)
    with pytest.raises(RuntimeError):
        replay_raw_load(spark, request, published, raw, landing, "2025-02-01 00:00:00", after_request=build)
    assert replay_raw_load(spark, request, published, raw, landing, "2025-02-01 00:00:00", after_request=build) == [5]
    assert built == [5, 5]


def test_repeated_whole_numbers_are_found_in_blocks(spark):
    values = [*range(-200, 1000), -130, 63, 64, 64, None, None, 2**62, 2**62]
    table = spark.createDataFrame([(v,) for v in values], "k bigint")
    found = {r["key_value"]: r["copies"] for r in audit_ops.check_unique(table, "t", ["k"]).collect()}
    assert found == {"-130": 2, "63": 2, "64": 3, None: 2, str(2**62): 2}
    once = table.where("k BETWEEN 100 AND 900")
    assert audit_ops.may_repeat(once, "k").count() == 0


def test_fact_is_numbered_from_stored_staging(layer):
    plan = fact_trip(layer.staging(), layer.dimensions(), 2025)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_texts_are_grouped_only_if_their_hash_repeats(spark):
    texts = spark.range(500).select(F.col("id").cast("string").alias("k"))
    assert audit_ops.may_repeat(texts, "k").count() == 0
    twice = texts.union(texts.where("k = '7'")).union(spark.createDataFrame([(None,), (None,), ("",)], "k string"))
    found = {r["key_value"]: r["copies"] for r in audit_ops.check_unique(twice, "t", ["k"]).collect()}
    assert found == {"7": 2, None: 2}
