"""Monthly files as published, yearly builds side by side, and a warehouse that grows by month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import clean_layer as cl
from farebox.plans import jobs
from farebox.plans.growing import ChangedFile, GrowingLayer
from farebox.plans.trip_schema import FACT_COLUMNS
from farebox.plans.warehouse import MissingPeriods, build_from_monthly_files
from farebox.sources.trip_files import file_name, read_monthly_files
from farebox.workspace import fresh_dir

TS = "2026-01-01 00:00:00"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def trips(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/yellow_trips.parquet")


def publish(trips, folder, months):
    """Write monthly files; those up to June with older column types and an older name."""
    for month in months:
        records = trips.where(F.col("source_file") == file_name("yellow", 2025, month)).drop("source_file")
        if month <= 6:
            records = records.withColumns({"VendorID": F.col("VendorID").cast("long"),
                                           "passenger_count": F.col("passenger_count").cast("double")})
            records = records.withColumnRenamed("Airport_fee", "airport_fee")
        records.write.mode("overwrite").parquet(f"{folder}/{file_name('yellow', 2025, month)}")


def test_a_folder_of_files_with_two_schemas_builds_like_one_table(spark, tables_dir, trips):
    folder = fresh_dir(spark, "published")
    publish(trips, folder, range(1, 12))
    with pytest.raises(FileNotFoundError, match="2025-12"):
        read_monthly_files(spark, folder, "yellow", 2025)
    publish(trips.limit(0), folder, [12])
    root = fresh_dir(spark, "from-files")
    with pytest.raises(MissingPeriods, match=r"\[12\]"):
        build_from_monthly_files(spark, folder, "yellow", 2025, root, TS)
    publish(trips, folder, [12])
    groups = read_monthly_files(spark, folder, "yellow", 2025)
    assert [len(files) for files, _ in groups] == [6, 6]
    layer = build_from_monthly_files(spark, folder, "yellow", 2025, root, TS)
    assert same(layer.staging(), jobs.stage_trips(spark, tables_dir))


def test_files_are_named_by_their_own_period_whatever_the_folder_is_called(spark, trips):
    folder = f"{fresh_dir(spark, 'published')}/green_tripdata_2025-02.parquet"
    publish(trips, folder, range(1, 13))
    names = {r[0] for _, records in read_monthly_files(spark, folder, "yellow", 2025)
             for r in records.select("source_file").distinct().collect()}
    assert names == {file_name("yellow", 2025, m) for m in range(1, 13)}


def test_years_stay_apart_and_a_stopped_build_changes_nothing(spark, tables_dir):
    warehouse = jobs.new_warehouse(spark, "years")
    raw = jobs.raw_trips(spark, tables_dir)
    with pytest.raises(FileNotFoundError):
        cl.current_layer(warehouse, 2025)
    first = cl.build_clean_layer(raw, warehouse, 2025)
    before = {name: first.table(name).count() for name in first.table_names()}
    next_year = raw.withColumns({c: F.col(c) + F.expr("INTERVAL '365' DAY") for c in raw.columns if c.endswith("_datetime")})
    cl.build_clean_layer(next_year, warehouse, 2026)
    assert cl.current_years(warehouse) == [2025, 2026]

    def refuse(layer):
        raise RuntimeError("not good enough")
    with pytest.raises(RuntimeError, match="good"):
        cl.build_clean_layer(raw.limit(100), warehouse, 2025, refuse)
    current = cl.current_layer(warehouse, 2025)
    assert {name: current.table(name).count() for name in current.table_names()} == before
    cl.build_clean_layer(raw.where("pu_location_id = 161"), warehouse, 2025)
    assert 0 < cl.current_layer(warehouse, 2025).fact().count() < before["fact_trip"]
    facts = {r[0]: r[1] for r in cl.yearly_facts(warehouse).groupBy("build_year").count().collect()}
    assert facts[2025] == cl.current_layer(warehouse, 2025).fact().count() and facts[2026] > 0


def test_a_growing_warehouse_keeps_its_keys(spark, tables_dir, trips):
    layer = GrowingLayer(jobs.new_warehouse(spark, "growing"), 2025)
    raw = jobs.raw_trips(spark, tables_dir, keep_source_file=True)
    files = {m: raw.where(F.col("source_file") == file_name("yellow", 2025, m)).drop("source_file") for m in (1, 2, 3)}
    kept = None
    for month, records in files.items():
        assert layer.add_month(month, records)
        fact = spark.createDataFrame(layer.fact().collect(), layer.fact().schema)
        keys = sorted(r[0] for r in fact.select("trip_key").collect())
        assert keys == list(range(1, len(keys) + 1))
        if kept is not None:
            assert same(fact.where(F.col("loaded_month") < month), kept)
        kept = fact
    assert not layer.add_month(2, files[2]) and same(layer.fact(), kept)
    with pytest.raises(ChangedFile):
        layer.add_month(2, files[2].where("vendor_id = 1"))
    assert same(layer.fact(), kept)

    whole = cl.build_clean_layer(files[1].union(files[2]).union(files[3]), jobs.new_warehouse(spark, "whole"), 2025)
    values = [c for c in FACT_COLUMNS if not c.endswith("_key")]
    assert same(layer.fact().select(*values), whole.fact().select(*values))
    for name in whole.dimensions():
        ids = f"{name.removeprefix('dim_')}_id"
        assert same(layer.read(name).select(ids), whole.dimension(name).select(ids))
