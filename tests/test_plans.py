"""Physical plans: pushdown, pruning, broadcast joins, no Python on the hot path."""

from __future__ import annotations

import pytest

from farebox.plans import jobs, reports
from farebox.plans import staging as stg
from farebox.plans.facts import fact_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.fixture(scope="module")
def layer(spark, tables_dir):
    return jobs.clean_layer_from_trips(spark, tables_dir)


def test_staging_pushes_filters_into_the_scan(spark, tables_dir):
    plan = _plan(stg.stage_trips(jobs.raw_trips(spark, tables_dir)))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" \
        in plan
    _no_python(plan)


def test_report_reads_only_needed_fact_columns(layer):
    df = reports.vendor_summary(layer.fact(), layer.dimension("dim_vendor"))
    plan = _plan(df)
    assert "ReadSchema: struct<vendor_key:int,trip_distance:decimal(12,2),total_amount:decimal(12,2)>" \
        in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    _no_python(plan)


def test_fact_joins_broadcast_dimensions(layer):
    plan = _plan(fact_rows(layer.staging(), layer.dimensions(), 2025))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_date_range_read_prunes_months(layer):
    df = layer.fact_between("2025-03-01", "2025-04-15")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(trip_month" in plan
    assert "trip_month#" in plan and "<= 4" in plan
    months = {r[0].month for r in df.select("trip_date").distinct().collect()}
    assert months <= {3, 4}
    full = layer.fact().where("trip_date >= '2025-03-01' AND trip_date < '2025-04-15'")
    assert df.exceptAll(full).count() == 0 and full.exceptAll(df).count() == 0


def test_filter_period_uses_parquet_statistics(layer):
    plan = _plan(stg.filter_period(layer.staging(), 2025, 12))
    assert "PushedFilters: [IsNotNull(trip_date), GreaterThanOrEqual(trip_date,2025-12-01)" in plan


def test_profiles_stay_in_the_jvm(spark, tables_dir):
    from farebox.plans import profiles
    trips = jobs._trips(spark, tables_dir)
    for df in (profiles.profile_raw_months(trips), profiles.cross_file_duplicates(trips),
               profiles.erroneous_rows(trips)):
        _no_python(_plan(df))


def test_zone_pair_report_aggregates_before_naming(layer):
    df = reports.zone_pair_summary(layer.fact(), layer.dimension("dim_pickup_location"),
                                   layer.dimension("dim_dropoff_location"))
    plan = _plan(df)
    # Plan text cuts long schemas; columns follow table order, so this prefix shows the
    # scan reads the two zone keys and the two measures and nothing in between.
    assert ("ReadSchema: struct<pickup_location_key:int,dropoff_location_key:int,"
            "trip_distance:decimal(12,2),total_amount") in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    _no_python(plan)


def test_refresh_reads_only_the_touched_months_of_staging(layer):
    from farebox.plans.refresh import _new_months
    stored = layer.read(layer.staging_table)
    changes = stored.where("staged_month = 202503").limit(5).withColumn("change", stored["copies"])
    plan = _plan(_new_months(stored, changes))
    assert "PartitionFilters: [isnotnull(staged_month" in plan and "(staged_month" in plan and "202503)" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
