"""Incremental refresh of the clean layer after one monthly file is republished.

Stored staging and rejects hold, per distinct raw tuple, how many records hold
it. A republished file changes these counts by its new records less its old
ones, so the refresh reads that one raw period and the pickup months it
touches, never the other files: a tuple leaves with its last record and enters
with its first.

1. Everything that will change is worked out and written to a log folder of
   the warehouse (the file's records, and the new rows of the touched months);
   until the log is marked ready, no table has changed.
2. The raw period and the touched months are replaced from the log.
3. If the dimension members stay the same, fact months from the earliest
   changed month on are renumbered and replaced (keys of earlier months cannot
   move); otherwise dimensions and fact are rebuilt.

Each step of 2 and 3 can be repeated, so after a stop at any point the next
refresh (or ``finish_refreshes``) completes the interrupted one from its log.
The result equals a full rebuild on the changed files.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.clean_layer import (
    REJECTS_TABLE,
    STAGED_MONTH,
    CleanLayer,
    with_staged_month,
    write_dimensions,
    write_fact,
)
from farebox.plans.dimensions import DIMENSION_BUILDERS, DIMENSION_ID_COLUMNS, all_members
from farebox.plans.facts import in_key_order, keyed_fact, with_trip_month, year_rows
from farebox.plans.raw_load import with_lineage
from farebox.plans.staging import CLEANED_COLUMNS, reject_reason, with_trip_hash
from farebox.plans.trip_schema import FACT_TABLE, RAW_COLUMNS
from farebox.sources.raw_layer import RawLayer
from farebox.sources.tables import list_dirs, path_exists, read_marker, write_marker, write_parquet

LOG_FOLDER = "refresh_log"
READY, DECIDED, DONE = "ready", "decided", "done"


def _members(df: DataFrame) -> list[tuple]:
    """Sorted ``(dimension, id)`` pairs of a small member table."""
    return sorted(tuple(r) for r in df.select("dimension", "id").collect())


def _stored_members(layer: CleanLayer) -> DataFrame:
    """``dimension, id`` of the four stored dimensions."""
    parts = [layer.dimension(name).select(F.lit(name).alias("dimension"),
                                          F.col(DIMENSION_ID_COLUMNS[name]).alias("id"))
             for name in DIMENSION_BUILDERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_tuples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tuples whose number of records differs between two versions of a file.

    Returns their cleaned row, ``change`` (records gained or lost), ``reason``
    (the staging rule they fail, or NULL) and ``staged_month``.
    """
    counted = (with_trip_hash(old.select(*RAW_COLUMNS)).withColumn("change", F.lit(-1))
               .unionByName(with_trip_hash(new.select(*RAW_COLUMNS)).withColumn("change", F.lit(1))))
    changes = (counted.groupBy("trip_hash")
               .agg(F.sum("change").alias("change"), F.max(F.struct(*CLEANED_COLUMNS)).alias("row"))
               .where(F.col("change") != 0)
               .select("trip_hash", "row.*", "change"))
    return with_staged_month(changes.withColumn("reason", reject_reason()))


def _months(rows: DataFrame) -> list[int]:
    """The pickup months of a frame, one small aggregate."""
    return sorted(r[0] for r in rows.select(STAGED_MONTH).distinct().collect())


def _new_months(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """All rows of the months that ``changes`` touches, with new ``copies``.

    A row with no copies left has to go; ``held`` says if the tuple was stored.
    """
    touched = stored.where(F.col(STAGED_MONTH).isin(_months(changes))).withColumn("held", F.lit(True))
    both = touched.alias("s").join(changes.alias("c"), "trip_hash", "full_outer")
    kept = [c for c in stored.columns if c not in ("trip_hash", "copies")]
    copies = F.coalesce("s.copies", F.lit(0)) + F.coalesce("c.change", F.lit(0))
    return both.select("trip_hash", *[F.coalesce(f"s.{c}", f"c.{c}").alias(c) for c in kept],
                       copies.alias("copies"), F.coalesce("s.held", F.lit(False)).alias("held"))


def _refreshed_tables(layer: CleanLayer) -> list[str]:
    """Staging, and the rejects table where the warehouse keeps one."""
    rejects = [REJECTS_TABLE] if layer.exists(REJECTS_TABLE) else []
    return [layer.staging_table, *rejects]


def refresh_period(raw: RawLayer, layer: CleanLayer, month: int, republished: DataFrame,
                   catalogue: DataFrame, ingested_at: str) -> dict[str, object]:
    """Reload ``month`` of ``layer.year`` from ``republished`` records and patch the clean layer.

    ``republished`` holds the file's records with ``source_file``; a file
    without records leaves the earlier load in place. Returns a summary:
    removed and added staging rows and the fact months replaced. An earlier
    refresh that was interrupted is completed first.
    """
    finish_refreshes(raw, layer)
    spark = layer.warehouse.spark
    log = f"{layer.warehouse.root}/{LOG_FOLDER}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_parquet(with_lineage(republished, catalogue, ingested_at), f"{log}/records")
    records = spark.read.parquet(f"{log}/records")
    if records.isEmpty():
        return {"removed": 0, "added": 0, "fact_months": []}

    # A period that was never loaded has no old records.
    old = (raw.read([layer.year]).where(F.col("source_month") == month)
           if (layer.year, month) in raw.periods() else records.limit(0))
    write_parquet(changed_tuples(old, records), f"{log}/changes")
    changes = spark.read.parquet(f"{log}/changes")
    for table in _refreshed_tables(layer):
        failing = F.col("reason").isNotNull()
        part = changes.where(failing if table == REJECTS_TABLE else ~failing)
        write_parquet(_new_months(layer.read(table), part), f"{log}/{table}")
    write_marker(spark, f"{log}/{READY}")
    return _apply(raw, layer, log)


def finish_refreshes(raw: RawLayer, layer: CleanLayer) -> int:
    """Complete the refreshes that stopped after their log was ready; returns how many."""
    spark = layer.warehouse.spark
    logs = f"{layer.warehouse.root}/{LOG_FOLDER}"
    open_logs = [f"{logs}/{d}" for d in list_dirs(spark, logs)
                 if path_exists(spark, f"{logs}/{d}/{READY}")
                 and not path_exists(spark, f"{logs}/{d}/{DONE}")]
    for log in open_logs:
        _apply(raw, layer, log)
    return len(open_logs)


def _apply(raw: RawLayer, layer: CleanLayer, log: str) -> dict[str, object]:
    """Bring the tables to the state that a ready log describes."""
    spark = layer.warehouse.spark
    raw.write_periods(spark.read.parquet(f"{log}/records"))
    for table in _refreshed_tables(layer):
        _replace_months(layer, table, spark.read.parquet(f"{log}/{table}"))

    staged = spark.read.parquet(f"{log}/{layer.staging_table}")
    stays = F.col("copies") > 0
    in_fact = F.col("vendor_id").isNotNull() & (F.year("trip_date") == layer.year)
    found = staged.where(F.col("held") != stays).agg(
        F.count_if("held").alias("removed"), F.count_if(stays).alias("added"),
        F.min(F.when(in_fact, F.month("trip_date"))).alias("first")).first()

    # The stored dimensions say what to do only until they are rewritten, so the answer is kept.
    decision = read_marker(spark, f"{log}/{DECIDED}")
    if not decision:
        rebuild = _members(_stored_members(layer)) != _members(all_members(layer.staging()))
        decision = json.dumps({"rebuild": rebuild})
        write_marker(spark, f"{log}/{DECIDED}", decision)
    first = found["first"]
    if json.loads(decision)["rebuild"]:
        write_dimensions(layer)
        write_fact(layer)
        first = 1
    elif first is not None:
        _renumber_fact_from(layer, first)
    write_marker(spark, f"{log}/{DONE}")
    return {"removed": found["removed"], "added": found["added"],
            "fact_months": [] if first is None else list(range(first, 13))}


def _replace_months(layer: CleanLayer, table: str, rows: DataFrame) -> None:
    """Replace the pickup months that ``rows`` holds, those left without rows included."""
    kept = rows.where(F.col("copies") > 0).drop("held")
    layer.warehouse.replace_partitions(
        in_key_order(kept), layer.folder, table, [STAGED_MONTH])
    emptied = sorted(set(_months(rows)) - set(_months(kept)))
    layer.warehouse.empty_partitions(layer.folder, table, STAGED_MONTH, emptied)


def _renumber_fact_from(layer: CleanLayer, first_month: int) -> None:
    """Rebuild fact months ``first_month``..12 with keys continuing after earlier months."""
    year = layer.year
    stored = layer.fact_with_month()
    offset = stored.where(F.col("trip_month") < first_month).count()
    old_months = {r[0] for r in stored.where(F.col("trip_month") >= first_month)
                  .select("trip_month").distinct().collect()}
    start = F.lit(f"{year:04d}-{first_month:02d}-01").cast("date")
    rows = year_rows(layer.staging().where(F.col("trip_date") >= start), year)
    fact = with_trip_month(keyed_fact(rows, layer.dimensions(), first_key=offset + 1))
    new_months = {r[0] for r in rows.select(F.month("trip_date")).distinct().collect()}
    layer.warehouse.replace_partitions(fact.sortWithinPartitions("trip_month", "trip_date"), layer.folder,
                                       FACT_TABLE, ["trip_month"])
    layer.warehouse.empty_partitions(layer.folder, FACT_TABLE, "trip_month",
                                     sorted(old_months - new_months))
