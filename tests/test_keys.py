"""Dense surrogate keys: checked against a brute-force numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators.keys import number_members, sequential_keys, stored_keys


def _frame(spark, n=3000):
    rows = [(f"h{i:05d}", dt.date(2025, 1 + (i * 7) % 12, 1 + i % 28)) for i in range(n)]
    # Pile a third of the rows onto one day to exercise block splitting.
    rows += [(f"x{i:05d}", dt.date(2025, 6, 15)) for i in range(n // 2)]
    return spark.createDataFrame(rows, "trip_hash string, trip_date date")


def test_sequential_keys_are_dense_and_month_ordered(spark):
    df = _frame(spark)
    keyed = sequential_keys(df, "trip_key", "trip_date", "trip_hash", rows_per_block=97)
    rows = keyed.collect()
    keys = sorted(r["trip_key"] for r in rows)
    assert keys == list(range(1, len(rows) + 1))
    by_month = {}
    for r in rows:
        by_month.setdefault(r["trip_date"].month, []).append(r["trip_key"])
    months = sorted(by_month)
    for a, b in zip(months, months[1:]):
        assert max(by_month[a]) < min(by_month[b])


def test_sequential_keys_do_not_depend_on_partitioning(spark):
    df = _frame(spark)
    a = sequential_keys(df.repartition(7), "k", "trip_date", "trip_hash", rows_per_block=50)
    b = sequential_keys(df.coalesce(1), "k", "trip_date", "trip_hash", rows_per_block=50)
    assert a.exceptAll(b).count() == 0


def test_one_block_per_group_equals_global_row_number(spark):
    df = _frame(spark, 500)
    keyed = sequential_keys(df, "k", "trip_date", "trip_hash", rows_per_block=10_000)
    brute = df.withColumn("k", F.row_number().over(Window.orderBy("trip_date", "trip_hash"))
                          .cast("long"))
    assert keyed.select("trip_hash", "k").exceptAll(brute.select("trip_hash", "k")).count() == 0


def test_number_members(spark):
    df = spark.createDataFrame([(7,), (1,), (265,), (3,)], "id int")
    got = [(r["id"], r["key"]) for r in number_members(df, "id", "key").orderBy("id").collect()]
    assert got == [(1, 1), (3, 2), (7, 3), (265, 4)]


def test_many_members_are_numbered_in_runs(spark):
    # Made-up ids: 5000 scattered values over several tasks.
    ids = spark.createDataFrame([((i * 7919) % 100_003,) for i in range(5000)], "id int")
    keyed = number_members(ids, "id", "key")
    got = {r["id"]: r["key"] for r in keyed.collect()}
    assert [got[i] for i in sorted(got)] == list(range(1, len(got) + 1))


def test_each_block_part_has_its_own_task(spark):
    keyed = sequential_keys(_frame(spark), "k", "trip_date", "trip_hash", rows_per_block=97)
    rows = keyed.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) >= 8


def _check_numbering(keyed):
    rows = keyed.orderBy("k").select("k", "trip_date").collect()
    assert [r["k"] for r in rows] == list(range(1, len(rows) + 1))
    dates = [r["trip_date"] for r in rows]
    assert dates == sorted(dates)


def test_stored_rows_are_numbered_where_they_lie(spark, tmp_path):
    df = _frame(spark).repartition(5)
    df.sortWithinPartitions("trip_date").write.parquet(f"{tmp_path}/sorted")
    keyed = stored_keys(spark.read.parquet(f"{tmp_path}/sorted"), "k", "trip_date", "trip_hash")
    _check_numbering(keyed)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_scattered_and_unstored_rows_are_numbered_too(spark, tmp_path):
    df = _frame(spark).repartition(5)
    df.sortWithinPartitions("trip_hash").write.parquet(f"{tmp_path}/scattered")
    _check_numbering(stored_keys(spark.read.parquet(f"{tmp_path}/scattered"), "k", "trip_date", "trip_hash"))
    _check_numbering(stored_keys(df, "k", "trip_date", "trip_hash"))
