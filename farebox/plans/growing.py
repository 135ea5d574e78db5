"""A star schema that grows with each monthly file and never changes a key once given.

Every stored row belongs to the month of the first file that holds it. A file adds one
month to staging, dimensions and fact: the tuples no earlier file held, the dimension
members first seen in them with the next free keys, and their trips numbered after all
earlier ones. So the work per file is that of its own records plus a look at the earlier
fingerprints, and nothing stored before is rewritten.

A month counts when all its tables are written. After a stop the same file is loaded
again, which replaces what was half-written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.schemas import union_by_name
from farebox.plans.dimensions import DIMENSION_BUILDERS, DIMENSION_ID_COLUMNS, all_members
from farebox.plans.facts import in_key_order, keyed_fact, year_rows
from farebox.plans.staging import stage_trips
from farebox.plans.trip_schema import DIMENSION_TABLES, FACT_COLUMNS, FACT_TABLE
from farebox.sources.tables import Warehouse, list_names, write_marker, write_parquet

LOADED = "loaded_month"
STAGING = "stg_trip"


class ChangedFile(RuntimeError):
    """A file came back with other records after later months had been added."""


@dataclass
class GrowingLayer:
    """The tables of one running year under a warehouse root."""

    warehouse: Warehouse
    year: int

    @property
    def folder(self) -> str:
        return f"growing/{self.year}"

    def months(self) -> list[int]:
        """Months whose file has been loaded completely."""
        names = list_names(self.warehouse.spark, self.warehouse.path(self.folder, "_months"))
        return sorted(int(n) for n in names if n.isdigit())

    def read(self, table: str, months: list[int] | None = None) -> DataFrame:
        """Rows of the given loaded months (all by default)."""
        months = self.months() if months is None else months
        return self.warehouse.read(self.folder, table).where(F.col(LOADED).isin(months))

    def fact(self) -> DataFrame:
        return self.read(FACT_TABLE).select(*FACT_COLUMNS, F.col(LOADED).cast("int"))

    def _write(self, rows: DataFrame, table: str, month: int) -> None:
        """Replace one month; a month without rows is stored as an empty file."""
        path = f"{self.warehouse.path(self.folder, table)}/{LOADED}={month}"
        write_parquet(rows, path)

    def add_month(self, month: int, records: DataFrame) -> bool:
        """Extend all tables by the normalized ``records`` of a month's file.

        Returns False if the file was loaded before and is unchanged. Changed records
        are taken up if no later month has been added, and are an error otherwise,
        because keys of later months would have to move.
        """
        loaded = self.months()
        earlier = [m for m in loaded if m < month]
        new = stage_trips(records, known=self.read(STAGING, earlier) if earlier else None)
        if month in loaded:
            if _same_keys(new, self.read(STAGING, [month])):
                return False
        if any(m > month for m in loaded):
            raise ChangedFile(f"the file of {self.year}-{month:02d} has other records, and later months are loaded")
        self._write(in_key_order(new), STAGING, month)
        staged = self.warehouse.read(self.folder, STAGING).where(F.col(LOADED) == month).drop(LOADED)

        known = {name: self.read(name, earlier).drop(LOADED) if earlier else None for name in DIMENSION_TABLES}
        members = all_members(staged)
        if earlier:
            members = members.join(all_known(known), ["dimension", "id"], "left_anti")
        members = members.checkpoint()
        grown = {r["dimension"] for r in members.select("dimension").distinct().collect()}
        for name, build in DIMENSION_BUILDERS.items():
            if earlier and name not in grown and not self.warehouse.exists(f"{self.folder}/{name}", f"{LOADED}={month}"):
                continue
            key = f"{name.removeprefix('dim_')}_key"
            last = (known[name].agg(F.max(key)).first()[0] or 0) if earlier else 0
            ids = members.where(F.col("dimension") == name).select(F.col("id").alias(DIMENSION_ID_COLUMNS[name]))
            self._write(build(ids).withColumn(key, F.col(key) + F.lit(last)).coalesce(1), name, month)

        dims = {name: self.read(name, [*earlier, month]).drop(LOADED) for name in DIMENSION_TABLES}
        before = self.read(FACT_TABLE, earlier).count() if earlier else 0
        self._write(keyed_fact(year_rows(staged, self.year), dims, first_key=before + 1), FACT_TABLE, month)
        write_marker(self.warehouse.spark, self.warehouse.path(self.folder, f"_months/{month}"))
        return True


def all_known(dimensions: dict[str, DataFrame]) -> DataFrame:
    """``dimension, id`` of all members of some dimension tables."""
    return union_by_name([table.select(F.lit(name).alias("dimension"), F.col(f"{name.removeprefix('dim_')}_id").alias("id"))
                          for name, table in dimensions.items()])


def _same_keys(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same distinct fingerprints."""
    both = a.select("trip_hash", F.lit(1).alias("n")).union(b.select("trip_hash", F.lit(-1).alias("n")))
    return both.groupBy("trip_hash").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty()
