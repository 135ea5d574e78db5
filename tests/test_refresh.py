"""A month refresh that stops after any of its writes is completed by the next one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from farebox.plans import jobs
from farebox.plans.clean_layer import write_rejects
from farebox.plans.refresh import finish_refreshes, refresh_period
from farebox.plans.warehouse import build_clean_layer_from_raw
from farebox.sources.trip_files import file_name


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def stop_after(monkeypatch):
    """Make the session fail right after the given number of Parquet writes."""
    write = DataFrameWriter.parquet

    def arm(writes):
        left = [writes]

        def failing(self, *args, **kwargs):
            write(self, *args, **kwargs)
            left[0] -= 1
            if left[0] == 0:
                raise InterruptedError("stopped after a write")
        monkeypatch.setattr(DataFrameWriter, "parquet", failing)
        return lambda: monkeypatch.setattr(DataFrameWriter, "parquet", write)
    return arm


def test_interrupted_refreshes_are_completed(spark, tables_dir, stop_after):
    published = jobs.published_files(spark, tables_dir)
    raw = jobs._raw_year(spark, tables_dir)
    layer = build_clean_layer_from_raw(raw, jobs.new_warehouse(spark, "clean"), 2025)
    write_rejects(raw.read([2025]), layer)

    def refresh(month):
        # Made up for the test: the file comes back without zone 161 and with negative fares on cash trips.
        trips = published.stacked[2025].where(F.col("source_file") == file_name("yellow", 2025, month))
        changed = trips.where(~F.coalesce(F.col("PULocationID") == 161, F.lit(False))).withColumn(
            "fare_amount", F.when(F.col("payment_type") == 2, -1.0).otherwise(F.col("fare_amount")))
        return refresh_period(raw, layer, month, changed, published.catalogue, "2026-02-01 00:00:00")

    # The first four writes fill the log; then come the raw period, staging, rejects and the fact table.
    for month, writes in ((10, 2), (9, 5), (8, 6), (7, 8)):
        disarm = stop_after(writes)
        with pytest.raises(InterruptedError):
            refresh(month)
        disarm()
        assert finish_refreshes(raw, layer) == (1 if writes > 4 else 0)
        if writes <= 4:
            assert refresh(month)["removed"] > 0
    assert refresh(7) == {"removed": 0, "added": 0, "fact_months": []}

    rebuilt = build_clean_layer_from_raw(raw, jobs.new_warehouse(spark, "rebuilt"), 2025)
    write_rejects(raw.read([2025]), rebuilt)
    assert _same(layer.staging_with_copies(), rebuilt.staging_with_copies())
    assert _same(layer.rejects(), rebuilt.rejects())
    assert _same(layer.fact(), rebuilt.fact())
