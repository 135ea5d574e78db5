"""Audits of a built clean layer: unique keys, filled columns and fact-to-dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import audits
from farebox.plans.clean_layer import CleanLayer
from farebox.plans.trip_schema import DIMENSION_TABLES, FACT_COLUMNS, FACT_MEASURES, FACT_TABLE
from farebox.sources.tables import small_parts

_DIM_NAMES = {
    "dim_vendor": "vendor",
    "dim_payment_type": "payment_type",
    "dim_pickup_location": "pickup_location",
    "dim_dropoff_location": "dropoff_location",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique(layer: CleanLayer) -> DataFrame:
    """Repeated staging fingerprints, dimension ids or keys, and fact keys."""
    parts = [audits.check_unique(layer.staging(), layer.staging_table, ["trip_hash"])]
    for table in DIMENSION_TABLES:
        name = _DIM_NAMES[table]
        parts.append(audits.check_unique(layer.dimension(table), table,
                                         [f"{name}_id", f"{name}_key"]))
    parts.append(audits.check_unique(layer.fact(), FACT_TABLE, ["trip_key"]))
    return _union(parts)


def check_not_null(layer: CleanLayer) -> DataFrame:
    """NULL counts of the clean-layer columns that must be filled."""
    parts = [audits.check_not_null(layer.staging(), layer.staging_table,
                                   ["trip_hash", "pickup_datetime", "dropoff_datetime",
                                    "payment_type_id"])]
    parts.append(audits.check_not_null(layer.fact(), FACT_TABLE,
                                       [c for c in FACT_COLUMNS if c not in FACT_MEASURES]))
    for table in DIMENSION_TABLES:
        name = _DIM_NAMES[table]
        parts.append(audits.check_not_null(layer.dimension(table), table,
                                           [f"{name}_key", f"{name}_id", f"{name}_name"]))
    return _union(parts)


def check_foreign_keys(layer: CleanLayer) -> DataFrame:
    """Fact rows per key column whose key is NULL or names no dimension member."""
    return audits.check_foreign_keys(
        layer.fact(), {f"{_DIM_NAMES[t]}_key": (t, layer.dimension(t)) for t in DIMENSION_TABLES})


class LayersOutOfBalance(RuntimeError):
    """Records went missing, or came up twice, between two layers."""


def reconcile_layers(raw: DataFrame, layer: CleanLayer) -> DataFrame:
    """What became of the raw records of each pickup month, counted in the stored tables.

    ``raw`` holds the records that staging and rejects were built from. Fails
    if a month's copies, rejects and staged rows don't add up to its records,
    or its staged rows to those in and outside the fact table.
    """
    def by_month(rows: DataFrame, time: str, **counts) -> DataFrame:
        return rows.groupBy(F.year(time).alias("pickup_year"), F.month(time).alias("pickup_month")).agg(
            *[c.alias(name) for name, c in counts.items()])

    rows = F.count(F.lit(1))
    surplus = F.sum(F.col("copies") - 1)
    in_year = F.year("trip_date") == layer.year
    parts = [
        by_month(raw, "tpep_pickup_datetime", raw_records=rows),
        by_month(layer.staging_with_copies(), "trip_date", surplus_copies=surplus, staged=rows,
                 off_year=F.count_if(~in_year),
                 without_vendor=F.count_if(in_year & F.col("vendor_id").isNull())),
        by_month(layer.rejects(), "trip_date", surplus_copies=surplus, rejected=rows),
        by_month(layer.fact(), "trip_date", fact_rows=rows),
    ]
    together = parts[0]
    for p in parts[1:]:
        together = together.unionByName(p, allowMissingColumns=True)
    names = ["raw_records", "surplus_copies", "rejected", "staged", "off_year", "without_vendor",
             "fact_rows"]
    months = together.groupBy("pickup_year", "pickup_month").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).checkpoint()
    off = months.where(
        (F.col("raw_records") != F.col("surplus_copies") + F.col("rejected") + F.col("staged"))
        | (F.col("staged") != F.col("off_year") + F.col("without_vendor") + F.col("fact_rows"))).collect()
    if off:
        raise LayersOutOfBalance(f"months that do not balance: {[tuple(r) for r in off]}")
    return months


def audit_findings(layer: CleanLayer) -> list[str]:
    """Human-readable problems found by the three audits (empty on a sound build)."""
    problems = []
    with small_parts(layer.warehouse.spark):
        for r in check_unique(layer).groupBy("table_name", "column_name").count().collect():
            problems.append(f"{r['table_name']}.{r['column_name']} repeats {r['count']} values")
        for r in check_not_null(layer).where(F.col("null_count") > 0).collect():
            problems.append(f"{r['table_name']}.{r['column_name']} has {r['null_count']} NULLs")
        for r in check_foreign_keys(layer).where(F.col("orphan_count") > 0).collect():
            problems.append(f"fact_trip.{r['column_name']} has {r['orphan_count']} orphans")
    return problems
