"""Per-file profiles: oracle comparisons, laws between them, and sketch accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from farebox.plans import jobs
from farebox.plans import profiles
from farebox.plans import profiles_sql as P
from farebox.plans import staging as stg
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def trips(spark, tables_dir):
    return jobs._trips(spark, tables_dir)


@pytest.mark.parametrize("name", [
    "null_counts", "null_percentages", "duplicate_count", "duplicate_rows", "erroneous_rows",
    "error_rate", "profile_raw_months", "cross_file_duplicates", "pickup_zone_share",
])
def test_profile_matches_oracle(trips, tables_dir, name):
    assert_matches_sql(getattr(profiles, name)(trips), tables_dir,
                       getattr(P, name.upper() + "_SQL"))


def test_surplus_copies_per_file_equal_duplicate_counts(trips):
    per_file = {r[0]: r[1] for r in profiles.duplicate_rows(trips)
                .groupBy("source_file").count().collect()}
    for r in profiles.duplicate_count(trips).collect():
        assert per_file.get(r["source_file"], 0) == r["duplicate_rows"]


def test_profile_row_agrees_with_single_queries(trips):
    row = {r["source_file"]: r for r in profiles.profile_raw_months(trips).collect()}
    errors = {r["source_file"]: r for r in profiles.error_rate(trips).collect()}
    gappy = {r[0]: r[1] for r in profiles.columns_with_nulls(trips)
             .groupBy("source_file").count().collect()}
    for f, r in row.items():
        assert r["erroneous_rows"] == errors[f]["erroneous_count"]
        assert r["error_pct"] == errors[f]["error_pct"]
        assert r["columns_with_nulls"] == gappy.get(f, 0)


def test_approx_distinct_within_two_percent(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        tables = f"{data_root}/{scale}"
        est = {r["scope"]: r["distinct_estimate"]
               for r in jobs.approx_distinct_trips(spark, tables).collect()}
        raw = stg.normalize_source_names(jobs._trips(spark, tables))
        hashed = raw.select("source_file", stg.trip_fingerprint(raw).alias("h"))
        exact = {r[0]: r[1] for r in hashed.groupBy("source_file")
                 .agg(F.countDistinct("h")).collect()}
        exact["all"] = hashed.select("h").distinct().count()
        for scope, n in exact.items():
            assert abs(est[scope] - n) <= 0.02 * n, (scale, scope, est[scope], n)


def test_missing_periods_finds_the_empty_file(spark, tables_dir):
    got = {tuple(r) for r in jobs.missing_periods(spark, tables_dir).collect()}
    assert ("yellow", 2024, 7) in got
    assert not {m for d, y, m in got if y == 2025}
