"""Raw layer loads: idempotent periods, empty files, widening, resume after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.plans.raw_load import load_files, replay_raw_load
from farebox.plans.warehouse import MissingPeriods, union_months
from farebox.sources.landing import LandingArea
from farebox.sources.raw_layer import RawLayer
from farebox.sources.trip_files import file_name, read_table
from farebox.workspace import fresh_dir

TS = "2026-01-01 00:00:00"


def _counts(raw):
    return {(r[0], r[1]): r[2] for r in raw.row_counts().collect()}


def test_reload_replaces_period_and_leaves_others(spark, tables_dir):
    published = jobs.published_files(spark, tables_dir)
    raw = RawLayer(spark, fresh_dir(spark, "raw-test"))
    feb, mar = file_name("yellow", 2025, 2), file_name("yellow", 2025, 3)
    load_files(raw, published, 2025, [feb, mar], TS)
    before = _counts(raw)
    load_files(raw, published, 2025, [mar], "2026-02-02 00:00:00")
    after = _counts(raw)
    assert before == after
    trips = read_table(spark, tables_dir, "yellow_trips")
    assert after[(2025, 3)] == trips.where(F.col("source_file") == mar).count()
    stamps = {r[0] for r in raw.read([2025]).where("source_month = 3")
              .select(F.col("ingested_at").cast("string")).distinct().collect()}
    assert stamps == {"2026-02-02 00:00:00"}


def test_empty_file_leaves_earlier_rows(spark, tables_dir):
    published = jobs.published_files(spark, tables_dir)
    raw = RawLayer(spark, fresh_dir(spark, "raw-test"))
    june = file_name("yellow", 2024, 6)
    load_files(raw, published, 2024, [june], TS)
    n = _counts(raw)[(2024, 6)]
    # The July 2024 file arrived empty: loading it writes nothing.
    load_files(raw, published, 2024, [file_name("yellow", 2024, 7)], TS)
    assert _counts(raw) == {(2024, 6): n}


def test_union_months_fails_on_a_missing_month(spark, tables_dir):
    published = jobs.published_files(spark, tables_dir)
    raw = RawLayer(spark, fresh_dir(spark, "raw-test"))
    load_files(raw, published, 2024, [file_name("yellow", 2024, m) for m in range(1, 13)], TS)
    with pytest.raises(MissingPeriods, match=r"\[7\]"):
        union_months(raw, 2024)


def test_years_union_with_widened_types(spark, tables_dir):
    published = jobs.published_files(spark, tables_dir)
    raw = RawLayer(spark, fresh_dir(spark, "raw-test"))
    load_files(raw, published, 2024, [file_name("yellow", 2024, 1)], TS)
    load_files(raw, published, 2025, [file_name("yellow", 2025, 1)], TS)
    types = dict(raw.read().dtypes)
    assert (types["vendor_id"], types["passenger_count"], types["ratecode_id"]) == \
        ("bigint", "double", "double")
    assert raw.read([2025]).dtypes[0] == ("vendor_id", "int")
    assert "cbd_congestion_fee" not in raw.read([2024]).columns
    both = raw.read()
    assert both.where((F.col("source_year") == 2024)
                      & F.col("cbd_congestion_fee").isNotNull()).count() == 0


def test_resume_after_stop_equals_one_run(spark, tables_dir):
    log = read_table(spark, tables_dir, "ingest_requests")
    published = jobs.published_files(spark, tables_dir)
    once = RawLayer(spark, fresh_dir(spark, "raw-once"))
    replay_raw_load(spark, log, published, once, LandingArea(spark, fresh_dir(spark, "l")), TS)
    for stop in (1, 3):
        done = []

        def interrupt(request_id, done=done, stop=stop):
            done.append(request_id)
            if len(done) == stop:
                # Made up for the test: part files of a commit that was cut off.
                stray = raw.read().limit(7)
                stray.write.mode("append").partitionBy("source_year", "source_month").parquet(raw.root)
                raise InterruptedError("stopped")
        raw = RawLayer(spark, fresh_dir(spark, "raw-resume"))
        landing = LandingArea(spark, fresh_dir(spark, "l"))
        with pytest.raises(InterruptedError):
            replay_raw_load(spark, log, published, raw, landing, TS, after_request=interrupt)
        replay_raw_load(spark, log, published, raw, landing, TS)
        a = raw.read().drop("ingested_at")
        b = once.read().drop("ingested_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_requests_between_two_hooks_are_loaded_together(spark, tables_dir, monkeypatch):
    log = read_table(spark, tables_dir, "ingest_requests")
    published = jobs.published_files(spark, tables_dir)
    raw = RawLayer(spark, fresh_dir(spark, "raw-hooked"))
    write, loads, found = RawLayer.write_periods, [], []
    monkeypatch.setattr(RawLayer, "write_periods", lambda self, rows: (loads.append(1), write(self, rows)))
    third = log.orderBy("requested_at", "request_id").collect()[2]["request_id"]

    def hook(request_id):
        found.append((request_id, len(loads), len(raw.periods())))
    ran = replay_raw_load(spark, log, published, raw, LandingArea(spark, fresh_dir(spark, "l")), TS,
                          after_request=hook, hooked=[third])
    assert found == [(third, 1, 12)]
    assert len(loads) == 3 and len(ran) > 3  # the rest: one load for each of two years
    assert replay_raw_load(spark, log, published, raw, LandingArea(spark, fresh_dir(spark, "l")), TS) == []
