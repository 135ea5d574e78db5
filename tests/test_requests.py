"""Request validation and the landing replay on hand-built request logs."""

from __future__ import annotations

import datetime as dt

from farebox.plans.requests import (
    land_incremental,
    trigger_clean_after_raw,
    validate_ingest_requests,
)

LOG_SCHEMA = ("request_id bigint, requested_at timestamp_ntz, dataset string, year int, "
              "months array<int>, force_download boolean, batch_size int")
CATALOGUE_SCHEMA = ("file_name string, dataset string, year int, month int, source_url string, "
                    "published_at timestamp_ntz, landed_at timestamp_ntz")


def _t(day):
    return dt.datetime(2026, 3, day)


def _catalogue(spark, landed=()):
    # A file catalogue made up for the test.
    rows = [(f"yellow_tripdata_2025-{m:02d}.parquet", "yellow", 2025, m,
             f"https://files.example/{m}", _t(1), _t(1) if m in landed else None)
            for m in range(1, 13)]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


def test_defaults_duplicates_and_errors(spark):
    # Request logs in these tests are made up for the test.
    log = spark.createDataFrame([
        (1, _t(1), "yellow", 2025, [1, 2], False, 10),
        (1, _t(1), "yellow", 2025, [1, 2], False, 10),   # logged twice
        (2, _t(2), None, None, None, None, None),          # nothing given
        (3, _t(3), " Yellow", 2025, [], False, 0),
        (4, _t(4), "yellow", 2025, [0, 1], True, 1),
        (5, _t(5), "yellow", 2025, [12, 13], False, 5),
    ], LOG_SCHEMA)
    got = {r["request_id"]: r for r in validate_ingest_requests(log).collect()}
    assert len(got) == 5
    assert (got[2]["dataset"], got[2]["year"], got[2]["months"], got[2]["force_download"],
            got[2]["batch_size"], got[2]["valid"]) == ("yellow", 2025, [1, 2, 3, 4], False,
                                                       50000, True)
    assert got[3]["dataset"] == " Yellow" and got[3]["error"] == "empty_months"
    assert got[4]["error"] == "month_out_of_range" and not got[4]["valid"]
    assert got[5]["error"] == "month_out_of_range"
    assert got[1]["error"] is None and got[1]["valid"]


def test_landing_replay(spark):
    log = spark.createDataFrame([
        (10, _t(1), "yellow", 2025, [1, 2, 3], False, 1),
        (11, _t(2), "yellow", 2025, [3, 3, 4], False, 1),
        (12, _t(3), "yellow", 2025, [2], True, 1),
        (13, _t(4), "Yellow", 2025, [5, 6], False, 1),
        (14, _t(5), "yellow", 2025, [7, 13], False, 1),   # invalid: no rows
        (15, _t(6), "yellow", 2026, [1, 2], False, 1),    # unknown file: stops at once
    ], LOG_SCHEMA)
    got = {(r["request_id"], r["seq"]): r["action"]
           for r in land_incremental(log, _catalogue(spark, landed={1})).collect()}
    assert got == {
        (10, 1): "reuse", (10, 2): "download", (10, 3): "download",
        (11, 1): "reuse", (11, 2): "reuse", (11, 3): "download",
        (12, 1): "download",
        (13, 1): "not_found",
        (15, 1): "not_found",
    }


def test_trigger_only_on_exact_last_months(spark):
    log = spark.createDataFrame([
        (1, _t(1), "yellow", 2025, [9, 10, 11, 12], False, 1),
        (2, _t(2), "yellow", 2025, [11, 12, 9, 10], False, 1),
        (3, _t(3), "yellow", 2026, [9, 10, 11, 12], False, 1),
        (4, _t(4), None, None, None, None, None),
    ], LOG_SCHEMA)
    got = {r["request_id"]: r for r in trigger_clean_after_raw(log, _catalogue(spark)).collect()}
    assert got[1]["triggers_clean"] and got[1]["clean_year"] == 2025
    assert got[1]["clean_dataset"] == "yellow"
    assert got[2]["completed"] and not got[2]["triggers_clean"]
    assert not got[3]["completed"] and not got[3]["triggers_clean"]
    assert got[4]["completed"] and not got[4]["triggers_clean"] and got[4]["clean_year"] is None
