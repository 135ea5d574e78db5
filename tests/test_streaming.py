"""Streams: restarts neither skip nor repeat files, and a replayed batch adds nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.plans import staging as stg
from farebox.plans.raw_load import load_files
from farebox.sources.landing import LandingArea
from farebox.sources.raw_layer import RawLayer
from farebox.sources.trip_files import file_name
from farebox.streaming.raw_ingest import read_streamed_raw, run_raw_ingest
from farebox.streaming.staging_stream import (
    read_daily_counts,
    read_streamed_staging,
    run_stage_stream,
)
from farebox.workspace import fresh_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_stream_with_restarts_equals_batch_load(spark, tables_dir):
    root = fresh_dir(spark, "stream-test")
    landing = LandingArea(spark, f"{root}/landing")
    published = jobs.published_files(spark, tables_dir)
    schema = jobs._record_schema(spark, tables_dir)
    for wave in ([1, 2, 3], [4], [5, 6, 7, 8, 9, 10, 11, 12]):
        jobs._land_in_order(landing, published, wave)
        run_raw_ingest(spark, landing.root, schema, published.catalogue, f"{root}/raw",
                       f"{root}/ck", max_files_per_trigger=2)
    # A restart with nothing new changes nothing, nor does a file that is landed again.
    run_raw_ingest(spark, landing.root, schema, published.catalogue, f"{root}/raw", f"{root}/ck")
    jobs._land_in_order(landing, published, [1])
    run_raw_ingest(spark, landing.root, schema, published.catalogue, f"{root}/raw", f"{root}/ck")
    streamed = read_streamed_raw(spark, f"{root}/raw").drop("ingested_at")
    batch = RawLayer(spark, fresh_dir(spark, "batch-raw"))
    load_files(batch, published, 2025, [file_name("yellow", 2025, m) for m in range(1, 13)],
               "2026-01-01 00:00:00")
    assert _same(streamed, batch.read([2025]).drop("ingested_at"))


def test_stage_stream_equals_batch_staging(spark, tables_dir):
    root = fresh_dir(spark, "stream-test")
    landing = LandingArea(spark, f"{root}/landing")
    published = jobs.published_files(spark, tables_dir)
    schema = jobs._record_schema(spark, tables_dir)
    for wave in ([1, 2, 3, 4, 5, 6], [7, 8, 9, 10, 11, 12]):
        jobs._land_in_order(landing, published, wave)
        run_stage_stream(spark, landing.root, schema, f"{root}/staging", f"{root}/daily",
                         f"{root}/ck", max_files_per_trigger=3)
    staged = read_streamed_staging(spark, f"{root}/staging")
    batch = stg.stage_trips(jobs.raw_trips(spark, tables_dir))
    assert _same(staged, batch)
    counts = read_daily_counts(spark, f"{root}/daily")
    expected = batch.groupBy("trip_date").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    assert _same(counts, expected)


def test_replayed_batch_adds_nothing(spark, tables_dir):
    root = fresh_dir(spark, "stream-test")
    landing = LandingArea(spark, f"{root}/landing")
    published = jobs.published_files(spark, tables_dir)
    schema = jobs._record_schema(spark, tables_dir)
    jobs._land_in_order(landing, published, [1, 2, 3, 4])

    def run():
        run_stage_stream(spark, landing.root, schema, f"{root}/staging", f"{root}/daily",
                         f"{root}/ck", max_files_per_trigger=2)

    run()
    before = read_streamed_staging(spark, f"{root}/staging").count()
    # A crash after the last batch wrote its rows but before it was committed:
    # the restart runs that batch again from the state it started from.
    commits = f"{root}/ck/commits".removeprefix("file:")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    run()
    assert last in {int(n) for n in os.listdir(commits) if n.isdigit()}
    staged = read_streamed_staging(spark, f"{root}/staging")
    assert staged.count() == before
    assert staged.count() == staged.select("trip_hash").distinct().count()
    assert read_daily_counts(spark, f"{root}/daily").agg(F.sum("trips")).first()[0] == before
    months = jobs.raw_trips(spark, tables_dir, keep_source_file=True).where(
        F.col("source_file").isin([file_name("yellow", 2025, m) for m in range(1, 5)]))
    assert _same(staged, stg.stage_trips(months))
