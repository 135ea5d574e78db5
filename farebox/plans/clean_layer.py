"""The clean layer of one year: staging, four dimensions and the fact table.

``build_clean_layer`` writes the six tables under a warehouse root and
returns a handle that reads them back. Staging is written once and read by
the dimension builds and the fact build, so the deduplicating shuffle over
the raw records runs once per build.

Every year has its own folder, and every build a folder of its own in it. When all six
tables are written, the build is published by one empty file whose name says which build
readers are to use (``current_layer``). So a build changes nothing of another year, and
until it is complete, readers find all tables of the last complete one. Folders of earlier
builds stay for readers that still use them; an operator removes them when none does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.schemas import union_by_name
from farebox.plans.dimensions import DIMENSION_BUILDERS, DIMENSION_ID_COLUMNS, all_members
from farebox.plans.facts import fact_trip, in_key_order, with_trip_month
from farebox.plans.staging import (
    LEAST_SPLIT,
    dedupe_by_fingerprint,
    is_valid_trip,
    split_copies,
    stage_trips,
    staging_rejects,
    with_trip_hash,
)
from farebox.plans.trip_schema import DIMENSION_TABLES, FACT_COLUMNS, FACT_TABLE, STAGING_COLUMNS, STAGING_TABLE
from farebox.sources.catalog import register_tables
from farebox.sources.tables import Warehouse, list_names, write_marker

CLEAN = "clean"
PUBLISHED = "_published"
REJECTS_TABLE = "stg_trip_rejects"
REJECT_COLUMNS = [*STAGING_COLUMNS, "copies", "reason"]
STAGED_MONTH = "staged_month"


@dataclass
class CleanLayer:
    """Handle on the clean tables of one year, as one build stored them."""

    warehouse: Warehouse
    year: int
    build: str = "build"

    @property
    def period(self) -> str:
        """The year, or range of years, that the tables are about."""
        return str(self.year)

    @property
    def folder(self) -> str:
        """Where the build's tables lie in the warehouse."""
        return f"{CLEAN}/{self.period}/{self.build}"

    @property
    def staging_table(self) -> str:
        return STAGING_TABLE.format(year=self.period)

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        return self.warehouse.read(self.folder, table, columns)

    def exists(self, table: str) -> bool:
        return self.warehouse.exists(self.folder, table)

    def staging(self) -> DataFrame:
        return self.read(self.staging_table, STAGING_COLUMNS)

    def staging_with_copies(self) -> DataFrame:
        """Staging and, per row, the number of raw records that hold it."""
        return self.read(self.staging_table, [*STAGING_COLUMNS, "copies"])

    def rejects(self) -> DataFrame:
        """The stored quarantine of the tuples that staging drops."""
        return self.read(REJECTS_TABLE, REJECT_COLUMNS)

    def dimension(self, name: str) -> DataFrame:
        return self.read(name)

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: self.dimension(name) for name in DIMENSION_TABLES}

    def fact(self) -> DataFrame:
        """The fact table's 15 columns (the stored ``trip_month`` partition is dropped)."""
        return self.read(FACT_TABLE, FACT_COLUMNS)

    def fact_with_month(self) -> DataFrame:
        return self.read(FACT_TABLE)

    def fact_between(self, start: str, end: str) -> DataFrame:
        """Fact rows with ``start <= trip_date < end`` (ISO dates within the layer's year).

        The date bounds also become bounds on the ``trip_month`` partition
        column, so only the month folders of the range are listed and read;
        inside them Parquet min/max statistics skip row groups by date.
        """
        lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        fact = self.fact_with_month()
        d = F.col("trip_date")
        rows = fact.where((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))
        if lo.year == self.year == (hi - dt.timedelta(days=1)).year:
            last = (hi - dt.timedelta(days=1)).month
            rows = rows.where(F.col("trip_month").between(lo.month, last))
        return rows.select(*FACT_COLUMNS)

    def table(self, name: str) -> DataFrame:
        if name == self.staging_table:
            return self.staging()
        if name == FACT_TABLE:
            return self.fact()
        return self.dimension(name)

    def table_names(self) -> list[str]:
        return [self.staging_table, *DIMENSION_TABLES, FACT_TABLE]

    def register(self, database: str) -> list[str]:
        """Register the six stored tables in a catalog database (``CREATE DATABASE IF NOT EXISTS``).

        The fact table's ``trip_month`` partitions are recovered so SQL reads
        prune them.
        """
        paths = {n: self.warehouse.path(self.folder, n) for n in self.table_names()}
        names = register_tables(self.warehouse.spark, database, paths)
        self.warehouse.spark.sql(f"ALTER TABLE {database}.{FACT_TABLE} RECOVER PARTITIONS")
        return names


def with_staged_month(rows: DataFrame) -> DataFrame:
    """Add ``staged_month``, the pickup month as yyyymm (0 without a pickup), the storage partition."""
    month = F.year("trip_date") * 100 + F.month("trip_date")
    return rows.withColumn(STAGED_MONTH, F.coalesce(month, F.lit(0)).cast("int"))


def _write_by_month(rows: DataFrame, layer: CleanLayer, table: str) -> None:
    layer.warehouse.write(with_staged_month(rows), layer.folder, table, partition_by=[STAGED_MONTH])


def write_staging(raw: DataFrame, layer: CleanLayer, least_split: int = LEAST_SPLIT) -> None:
    """Stage normalized raw records and store the result by pickup month.

    The stored table also holds each tuple's ``copies``, so that a republished
    file can be subtracted without looking at the other files again. Records without
    copies are stored by the task that reads them, and only the others are grouped, if there
    are at least ``least_split`` records and not too many of them are copies.
    """
    parts = split_copies(raw, least_split)
    if parts is None:
        rows = in_key_order(stage_trips(raw, with_copies=True))
    else:
        once, others = parts
        once = in_key_order(once, F.col("tpep_pickup_datetime").cast("timestamp_ntz").cast("date"))
        once = with_trip_hash(once).where(is_valid_trip()).withColumn("copies", F.lit(1).cast("long"))
        rows = once.unionByName(in_key_order(dedupe_by_fingerprint(others).where(is_valid_trip())))
    _write_by_month(rows, layer, layer.staging_table)


def write_rejects(raw: DataFrame, layer: CleanLayer) -> None:
    """Store the tuples that staging drops, by pickup month."""
    _write_by_month(staging_rejects(raw), layer, REJECTS_TABLE)


def write_dimensions(layer: CleanLayer) -> None:
    """Rebuild the four dimensions from stored staging; each is a small member set.

    The member ids of all four come from one pass over staging, checkpointed,
    and each dimension is built from its slice of that small table.
    """
    members = all_members(layer.staging()).checkpoint()
    for name, build in DIMENSION_BUILDERS.items():
        ids = members.where(F.col("dimension") == name).select(
            F.col("id").alias(DIMENSION_ID_COLUMNS[name]))
        layer.warehouse.write(build(ids).coalesce(1), layer.folder, name)


def write_fact(layer: CleanLayer) -> None:
    """Rebuild the fact table, stored partitioned by ``trip_month``."""
    fact = fact_trip(layer.staging(), layer.dimensions(), layer.year)
    layer.warehouse.write(with_trip_month(fact).sortWithinPartitions("trip_month", "trip_date"), layer.folder,
                          FACT_TABLE, partition_by=["trip_month"])


def new_build() -> str:
    """A name for the folder of a new build."""
    return f"build-{uuid.uuid4().hex[:12]}"


def _published(warehouse: Warehouse, period: int | str) -> list[str]:
    return [n for n in list_names(warehouse.spark, warehouse.path(f"{CLEAN}/{period}", PUBLISHED)) if "-" in n]


def publish(layer: CleanLayer) -> None:
    """Let readers of the year use this build from now on."""
    earlier = _published(layer.warehouse, layer.period)
    number = int(earlier[-1].split("-", 1)[0]) + 1 if earlier else 1
    write_marker(layer.warehouse.spark, layer.warehouse.path(f"{CLEAN}/{layer.period}", f"{PUBLISHED}/{number:08d}-{layer.build}"))


def current_layer(warehouse: Warehouse, year: int) -> CleanLayer:
    """The last complete build of a year."""
    builds = _published(warehouse, year)
    if not builds:
        raise FileNotFoundError(f"no complete clean layer of {year} in {warehouse.root}")
    return CleanLayer(warehouse, year, builds[-1].split("-", 1)[1])


def current_years(warehouse: Warehouse) -> list[int]:
    """The single years that have a complete clean layer."""
    years = [int(n) for n in list_names(warehouse.spark, f"{warehouse.root}/{CLEAN}") if n.isdigit()]
    return [y for y in years if _published(warehouse, y)]


def build_clean_layer(raw: DataFrame, warehouse: Warehouse, year: int,
                      check: Callable[[CleanLayer], None] | None = None) -> CleanLayer:
    """Stage ``raw`` (normalized raw records of ``year``'s files), build all six tables and publish them.

    ``check`` can look at the finished tables and raise, which leaves the build unpublished.
    """
    layer = CleanLayer(warehouse, year, new_build())
    write_staging(raw, layer)
    write_dimensions(layer)
    write_fact(layer)
    if check is not None:
        check(layer)
    publish(layer)
    return layer


def yearly_facts(warehouse: Warehouse) -> DataFrame:
    """The fact rows of every year's current build, with a leading ``build_year``."""
    frames = [current_layer(warehouse, y).fact().select(F.lit(y).alias("build_year"), "*")
              for y in current_years(warehouse)]
    return union_by_name(frames)


def table_row_counts(layer: CleanLayer) -> DataFrame:
    """``tabla, total`` for staging and fact."""
    return _labelled_counts(layer, [layer.staging_table, FACT_TABLE])


def dimension_counts(layer: CleanLayer) -> DataFrame:
    """``tabla, total`` for the four dimensions."""
    return _labelled_counts(layer, DIMENSION_TABLES)


def _labelled_counts(layer: CleanLayer, names: list[str]) -> DataFrame:
    parts = [layer.table(n).agg(F.count(F.lit(1)).alias("total"))
             .select(F.lit(n).alias("tabla"), F.col("total").cast("long"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
