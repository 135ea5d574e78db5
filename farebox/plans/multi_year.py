"""One star schema over several years of monthly files.

All years are staged together, so a trip filed across a year's end counts once
and keeps its place, and the dimensions have one set of keys. Columns are
matched by normalized name and widened where the years' files differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.clean_layer import (
    STAGED_MONTH,
    CleanLayer,
    new_build,
    publish,
    with_staged_month,
    write_dimensions,
    write_staging,
)
from farebox.plans.facts import keyed_fact
from farebox.plans.trip_schema import FACT_TABLE, RAW_COLUMNS
from farebox.plans.warehouse import require_all_months
from farebox.sources.raw_layer import RawLayer
from farebox.sources.tables import Warehouse


@dataclass
class MultiYearLayer(CleanLayer):
    """The stored clean tables of the years ``year`` to ``last_year``."""

    last_year: int = 0

    @property
    def period(self) -> str:
        return f"{self.year}_{self.last_year}"


def _fact_rows(staging: DataFrame, first: int, last: int) -> DataFrame:
    """Staged trips of the years that have a vendor."""
    date = F.col("trip_date")
    return staging.where(F.col("vendor_id").isNotNull() & (date >= F.lit(f"{first}-01-01").cast("date"))
                         & (date < F.lit(f"{last + 1}-01-01").cast("date")))


def build_multi_year(raw: RawLayer, warehouse: Warehouse, first: int, last: int) -> MultiYearLayer:
    """Build staging, dimensions and fact of all years from ``first`` to ``last``.

    Fails before it writes anything if a month of these years has no records.
    The fact table is stored by pickup month, and keys rise with the pickup date.
    """
    years = list(range(first, last + 1))
    for year in years:
        require_all_months(raw, year)
    layer = MultiYearLayer(warehouse, first, new_build(), last)
    records = raw.read(years).select(*RAW_COLUMNS)
    write_staging(records, layer)
    write_dimensions(layer)
    fact = keyed_fact(_fact_rows(layer.staging(), first, last), layer.dimensions())
    warehouse.write(with_staged_month(fact).sortWithinPartitions(STAGED_MONTH, "trip_date"), layer.folder,
                    FACT_TABLE, partition_by=[STAGED_MONTH])
    publish(layer)
    return layer
