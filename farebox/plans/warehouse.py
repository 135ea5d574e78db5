"""The yearly warehouse build: raw layer checks, clean layer, publication, audits."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.audits import audit_findings
from farebox.plans.clean_layer import CleanLayer, build_clean_layer
from farebox.plans.raw_load import load_monthly_files
from farebox.plans.staging import with_raw_columns
from farebox.plans.trip_schema import FACT_TABLE, RAW_COLUMNS
from farebox.sources.jdbc import export_tables
from farebox.sources.raw_layer import RawLayer
from farebox.sources.tables import Warehouse
from farebox.sources.trip_files import check_months

ALL_MONTHS = list(range(1, 13))


class MissingPeriods(RuntimeError):
    """A year's raw layer lacks months, so no clean build may run."""


def missing_months(raw: RawLayer, year: int) -> list[int]:
    """Months 1..12 of ``year`` with no raw partition (a partition exists only with rows)."""
    present = {m for y, m in raw.periods() if y == year}
    return [m for m in ALL_MONTHS if m not in present]


def require_all_months(raw: RawLayer, year: int) -> None:
    gaps = missing_months(raw, year)
    if gaps:
        raise MissingPeriods(f"raw layer has no rows for {year} months {gaps}")


def union_months(raw: RawLayer, year: int) -> DataFrame:
    """All raw records of the twelve periods of ``year``, matched by column name.

    Fails when a period is absent.
    """
    require_all_months(raw, year)
    return raw.read([year]).select(*RAW_COLUMNS, "source_year", "source_month")


def build_clean_layer_from_raw(raw: RawLayer, warehouse: Warehouse, year: int,
                               check: Callable[[CleanLayer], None] | None = None) -> CleanLayer:
    """Rebuild the clean layer of ``year`` from the raw layer; nothing is written if a month lacks rows.

    ``check`` runs before the new tables are published (see ``build_clean_layer``).
    """
    require_all_months(raw, year)
    return build_clean_layer(with_raw_columns(raw.read([year])), warehouse, year, check)


def build_from_monthly_files(spark: SparkSession, folder: str, dataset: str, year: int, root: str,
                             ingested_at: str) -> CleanLayer:
    """Load a year's monthly files from ``folder`` and build its clean layer under ``root``.

    The months may differ in column types and in the spelling of names. A month that has
    no file or no records fails the build before a clean table is written.
    """
    raw = RawLayer(spark, f"{root}/raw/{dataset}")
    load_monthly_files(spark, folder, dataset, year, raw, ingested_at)
    return build_clean_layer_from_raw(raw, Warehouse(spark, root), year, audit_or_fail)


def clean_table_counts(layer: CleanLayer) -> DataFrame:
    """``table_name, row_count`` for the six clean tables."""
    parts = [layer.table(n).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in layer.table_names()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_by_date(layer: CleanLayer, database: str) -> DataFrame:
    """Register the fact table for date-range reads and record its statistics.

    The stored fact is partitioned by ``trip_month`` and each file holds a
    contiguous, sorted run of ``trip_date``, so a date-range read prunes
    month folders and skips row groups by their min/max statistics. The table
    is registered in ``database`` and analysed (table and column statistics)
    so the optimizer knows its size and value ranges.
    """
    spark = layer.warehouse.spark
    name = f"{database}.{FACT_TABLE}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=layer.warehouse.path(layer.folder, FACT_TABLE),
                              source="parquet")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(name)


def audit_or_fail(layer: CleanLayer) -> None:
    """Raise if a unique key repeats, a required column has NULLs or a fact key is orphaned."""
    problems = audit_findings(layer)
    if problems:
        raise RuntimeError(f"clean layer audit failed with {len(problems)} findings: " + "; ".join(problems))


def layer_inventory(raw: RawLayer, layer: CleanLayer, dataset: str = "yellow") -> DataFrame:
    """``layer, table_name, row_count`` for raw periods and the six clean tables."""
    raw_rows = raw.row_counts().select(
        F.lit("raw").alias("layer"),
        F.format_string(f"{dataset}_tripdata_%04d_%02d", "source_year", "source_month")
        .alias("table_name"),
        F.col("row_count").cast("long"))
    clean_rows = clean_table_counts(layer).select(F.lit("clean").alias("layer"), "table_name",
                                                  "row_count")
    return raw_rows.unionByName(clean_rows)


def acceptance_checks(raw: RawLayer, layer: CleanLayer, year: int) -> DataFrame:
    """Acceptance checks of a full build: measured value, expectation and verdict."""
    spark = layer.warehouse.spark
    stg = layer.staging()
    fact = layer.fact()
    raw_periods = len([1 for y, _ in raw.periods() if y == year])
    s = stg.agg(F.count(F.lit(1)).alias("staging_rows"),
                F.count_if(F.col("payment_type_id").isNull()).alias("staging_null_payment")).first()
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count_if(F.col("payment_type_key").isNull()).alias("fact_null_pk"),
                 F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trip_count_sum")).first()
    measured = {**s.asDict(), **f.asDict()}
    checks = [
        (f"raw_periods_{year}", raw_periods, 12),
        ("clean_tables", sum(layer.exists(t) for t in layer.table_names()), 6),
        ("staging_null_payment_type_id", measured["staging_null_payment"], 0),
        ("fact_null_payment_type_key", measured["fact_null_pk"], 0),
        ("staging_rows", measured["staging_rows"], None),
        ("fact_rows", measured["fact_rows"], None),
        ("sum_trip_count_minus_fact_rows", measured["trip_count_sum"] - measured["fact_rows"], 0),
    ]
    return spark.createDataFrame(
        [(n, int(v), e, e is None or int(v) == e) for n, v, e in checks],
        "check_name string, value bigint, expected bigint, passed boolean")


def fact_month_ranges(layer: CleanLayer) -> DataFrame:
    """``trip_month, row_count, first_trip_key, last_trip_key`` of the stored fact."""
    return (layer.fact_with_month().groupBy("trip_month")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("trip_key").alias("first_trip_key"),
                 F.max("trip_key").alias("last_trip_key"))
            .select(F.col("trip_month").cast("int"), "row_count", "first_trip_key",
                    "last_trip_key"))


def validate_build_request(dataset: str, year: int, months: Sequence[int]) -> list[int]:
    """Check a build request before anything is read."""
    if not dataset:
        raise ValueError("dataset is empty")
    if not isinstance(year, int):
        raise ValueError(f"year must be an int, got {year!r}")
    return check_months(months)



def export_clean_layer(layer: CleanLayer, url: str, properties: dict[str, str],
                       schema: str = "clean") -> None:
    """Publish the six clean tables to an external database, replacing earlier copies.

    Keys declared: the staging fingerprint, each dimension's surrogate key and
    the fact key. See ``farebox.sources.jdbc`` for the swap that keeps the
    earlier copies when a write fails.
    """
    names = layer.table_names()
    keys = {layer.staging_table: ["trip_hash"], FACT_TABLE: ["trip_key"]}
    for name in names:
        if name.startswith("dim_"):
            keys[name] = [name.removeprefix("dim_") + "_key"]
    export_tables({n: layer.table(n) for n in names}, url, schema, properties, keys)
