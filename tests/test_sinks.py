"""CSV and named-table sinks, and the passenger CSV imputation, on made-up rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from farebox.sources.catalog import register_tables, scan_table, write_table
from farebox.sources.tables import open_partitions, write_parquet
from farebox.workspace import fresh_dir

# Passenger rows made up for the test: names with commas and parentheses, gaps.
PASSENGERS = [
    (1, 0, 3, "Doe, Mr. John", "male", 22.0, 1, 0, "A/5 21171", 7.25, None, "S"),
    (2, 1, 1, "Roe, Mrs. Jane (Jane Smith)", "female", None, 1, 0, "PC 17599", 71.28, "C85", "C"),
    (3, 1, 3, "Poe, Miss. Ann", "female", 26.0, 0, 0, "STON/O2. 3101282", 7.93, None, None),
    (4, 1, 1, "Loe, Mrs. May", "female", 35.0, 1, 0, "113803", None, "C123 C125", "S"),
    (5, 0, 3, "Moe, Mr. Bill", "male", 0.42, 0, 2, "373450", 8.05, None, "S"),
]
SCHEMA = ("PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
          "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string")


def test_named_table_replace_and_append(spark):
    location = fresh_dir(spark, "catalog-test")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sinks_test LOCATION '{location}'")
    df = spark.createDataFrame(PASSENGERS, SCHEMA)
    write_table(df, "sinks_test.passengers", "replace")
    write_table(df.limit(2), "sinks_test.passengers", "replace")
    assert spark.table("sinks_test.passengers").count() == 2
    write_table(df, "sinks_test.passengers", "append")
    assert spark.table("sinks_test.passengers").count() == 2 + len(PASSENGERS)
    assert scan_table(spark, "SELECT count(*) FROM sinks_test.passengers").first()[0] == 7
    with pytest.raises(ValueError):
        write_table(df, "sinks_test.passengers", "merge")


def test_register_tables_points_at_stored_folders(spark):
    path = fresh_dir(spark, "stored")
    spark.createDataFrame(PASSENGERS, SCHEMA).write.parquet(path)
    names = register_tables(spark, "registered_test", {"passengers": path})
    assert names == ["registered_test.passengers"]
    assert spark.table("registered_test.passengers").count() == len(PASSENGERS)


def test_named_tables_are_stored_compactly(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS compact_test LOCATION '{tmp_path}/compact'")
    rows = spark.range(50).selectExpr("id", "md5(CAST(id AS string)) AS fingerprint")
    for mode in ("replace", "append"):
        write_table(rows, "compact_test.t", mode)
    files = spark.table("compact_test.t").inputFiles()
    assert spark.table("compact_test.t").count() == 100
    assert all(f.endswith(".zstd.parquet") for f in files)


def test_partitions_are_written_without_sorting_rows_first(spark):
    """A task that writes several partitions must not hold all its rows to sort them."""
    name = f"sorted_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (n BIGINT, part BIGINT) USING parquet PARTITIONED BY (part)")
    explain = f"EXPLAIN INSERT INTO {name} SELECT id, id % 3 FROM range(9)"
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert "Sort" in spark.sql(explain).first()[0]
    with open_partitions(spark):
        assert "Sort" not in spark.sql(explain).first()[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    path = fresh_dir(spark, "partitions")
    write_parquet(spark.range(300).coalesce(1).withColumn("part", F.col("id") % 100), path, partition_by=["part"])
    assert spark.read.parquet(path).where("part = id % 100").count() == 300


def test_small_files_are_spread_over_tasks_when_a_table_is_written(spark):
    """One task must not get, and sort, most rows of a table because it has many small files."""
    table, copy = fresh_dir(spark, "small-files"), fresh_dir(spark, "copy")
    spark.range(0, 1200, 1, 120).write.parquet(table)
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    write_parquet(spark.read.parquet(table).withColumn("task", F.spark_partition_id()), copy)
    rows = [r["count"] for r in spark.read.parquet(copy).groupBy("task").count().collect()]
    assert sum(rows) == 1200 and max(rows) <= 100
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == setting
