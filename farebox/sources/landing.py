"""The landing area: local copies of published monthly files.

A copy lands at ``{root}/{dataset}_tripdata_{YYYY}_{MM}`` (the file name with
``_`` in place of ``-``). ``land`` writes the copies of many files in one
job, one folder per file, replacing a folder only for the files written. A file
without records gets an empty copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import list_dirs, write_parquet
from farebox.sources.trip_files import landing_name

COPY_COLUMN = "landed_copy"


def landed_file_name(c: str = COPY_COLUMN) -> Column:
    """The published file name of a landed copy (``..._2025_01`` -> ``..._2025-01.parquet``)."""
    return F.concat(F.regexp_replace(F.col(c), r"_(\d{2})$", "-$1"), F.lit(".parquet"))


@dataclass
class LandingArea:
    spark: SparkSession
    root: str

    def land(self, published: DataFrame, files: Sequence[str]) -> None:
        """Copy the records of ``files`` (a ``source_file`` filter on ``published``)."""
        files = sorted(set(files))
        if not files:
            return
        name = F.regexp_replace(F.regexp_replace("source_file", r"\.parquet$", ""), "-", "_")
        copies = (published.where(F.col("source_file").isin(files))
                  .withColumn(COPY_COLUMN, name))
        write_parquet(copies.drop("source_file"), self.root, "overwrite", [COPY_COLUMN],
                      dynamic=True)
        filled = {r[0] for r in copies.select("source_file").distinct().collect()}
        empty = self.spark.createDataFrame([], published.drop("source_file").schema)
        for f in files:
            if f not in filled:
                write_parquet(empty, self._path(f))

    def landed(self) -> list[str]:
        """Names of the landed copies."""
        return [d.split("=", 1)[1] for d in list_dirs(self.spark, self.root)
                if d.startswith(f"{COPY_COLUMN}=")]

    def _path(self, file_name: str) -> str:
        return f"{self.root}/{COPY_COLUMN}={landing_name(file_name)}"

    def missing(self, files: Sequence[str]) -> list[str]:
        """The files that have no landed copy."""
        landed = set(self.landed())
        return sorted(f for f in set(files) if landing_name(f) not in landed)

    def read(self, files: Sequence[str]) -> DataFrame:
        """Records of landed copies of one schema, with the ``source_file`` they are copies of."""
        copies = self.spark.read.option("basePath", self.root).parquet(*[self._path(f) for f in files])
        return copies.withColumn("source_file", landed_file_name()).drop(COPY_COLUMN)
