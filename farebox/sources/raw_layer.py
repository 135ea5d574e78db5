"""The raw layer: one Parquet table of loaded records, partitioned by period.

Each monthly file loads into the partition ``source_year=Y/source_month=M``
with its columns renamed to snake case and four lineage columns appended.
Loading a period uses dynamic partition overwrite, so a reload replaces that
period and leaves every other period untouched; a file with no records writes
no partition and so leaves an earlier load in place.

Files may store a column with different types (an older one keeps
``passenger_count`` as double), and each period keeps those of its file. On reading,
periods are grouped by the schema in their footers, each group is scanned once, and the
groups are unioned by name, widening types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.schemas import union_by_name
from farebox.plans.trip_schema import LINEAGE_COLUMNS
from farebox.sources.tables import list_dirs, path_exists, paths_by_schema, write_parquet


@dataclass
class RawLayer:
    """The raw table of one dataset under ``root``."""

    spark: SparkSession
    root: str

    def write_periods(self, records_with_lineage: DataFrame) -> None:
        """Replace exactly the periods present in the frame (dynamic partition overwrite)."""
        write_parquet(records_with_lineage, self.root, "overwrite",
                      ["source_year", "source_month"], dynamic=True)

    def years(self) -> list[int]:
        return [int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.root)
                if d.startswith("source_year=")]

    def periods(self) -> list[tuple[int, int]]:
        out = []
        for y in self.years():
            for d in list_dirs(self.spark, f"{self.root}/source_year={y}"):
                if d.startswith("source_month="):
                    out.append((y, int(d.split("=", 1)[1])))
        return sorted(out)

    def exists(self) -> bool:
        return path_exists(self.spark, self.root) and bool(self.years())

    def read(self, years: list[int] | None = None) -> DataFrame:
        """Loaded records of the given years (all by default), columns in table order."""
        chosen = self.years() if years is None else [y for y in years if y in self.years()]
        if not chosen:
            raise ValueError(f"the raw layer at {self.root} holds no period of {years}")
        periods = [f"{self.root}/source_year={y}/source_month={m}" for y, m in self.periods() if y in chosen]
        frames = [self.spark.read.option("basePath", self.root).parquet(*paths)
                  for _, paths in paths_by_schema(self.spark, periods)]
        data_cols = [c for c in frames[0].columns
                     if c not in ("source_year", "source_month", *LINEAGE_COLUMNS)]
        for f in frames[1:]:
            data_cols += [c for c in f.columns if c not in data_cols
                          and c not in ("source_year", "source_month", *LINEAGE_COLUMNS)]
        return union_by_name(frames, [*data_cols, *LINEAGE_COLUMNS])

    def row_counts(self, years: list[int] | None = None) -> DataFrame:
        """``source_year, source_month, row_count`` per loaded period of the years (all by default)."""
        years = [y for y in self.years() if years is None or y in years]
        if not years:
            return self.spark.createDataFrame(
                [], "source_year int, source_month int, row_count bigint")
        return (self.read(years).groupBy("source_year", "source_month")
                .agg(F.count(F.lit(1)).alias("row_count")))


def read_datasets(layers: dict[str, RawLayer]) -> DataFrame:
    """The records of several datasets, each from its own raw table, with a leading ``dataset``."""
    frames = [layer.read().withColumn("dataset", F.lit(name)) for name, layer in layers.items()]
    columns = list(dict.fromkeys(c for f in frames for c in f.columns))
    data = [c for c in columns if c not in ("dataset", *LINEAGE_COLUMNS)]
    return union_by_name(frames, ["dataset", *data, *LINEAGE_COLUMNS])
