"""Jobs over a folder of trip tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``{name}.parquet``: ``yellow_trips``
(the 2025 monthly files, stacked, with ``source_file``), ``yellow_trips_2024``,
``trip_files`` (the file catalogue), ``ingest_requests`` and
``ship_passengers``. Jobs that store tables write them under a fresh folder of
the shared root named by ``spark.checkpoint.dir`` and return what they read
back, so every result comes from the stored data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import imputation, schemas
from farebox.operators import profiling as profiling_ops
from farebox.plans import analyses, audits, profiles, reports, requests
from farebox.plans import warehouse as wh
from farebox.plans.raw_load import (
    PublishedFiles,
    load_files,
    replay_raw_load,
    with_lineage,
)
from farebox.plans import staging as stg
from farebox.plans import clean_layer as cl
from farebox.plans.clean_layer import CleanLayer, write_staging
from farebox.plans.growing import GrowingLayer
from farebox.plans.trip_schema import FACT_COLUMNS, RAW_COLUMNS
from farebox.sources import trip_files
from farebox.sources.catalog import write_table
from farebox.streaming.raw_ingest import read_streamed_raw, run_raw_ingest
from farebox.streaming.staging_stream import read_daily_counts, read_streamed_staging, run_stage_stream
from farebox.sources.landing import LandingArea
from farebox.sources.raw_layer import RawLayer
from farebox.sources.tables import Warehouse
from farebox.sources.trip_files import read_table
from farebox.workspace import fresh_dir

YEAR = 2025
TRIPS = "yellow_trips"


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse rooted in a fresh folder of the shared root."""
    return Warehouse(spark, fresh_dir(spark, label))


def raw_trips(spark: SparkSession, tables_dir: str, keep_source_file: bool = False) -> DataFrame:
    """All 2025 trip records with snake-case raw names."""
    df = read_table(spark, tables_dir, TRIPS)
    if not keep_source_file:
        df = df.drop("source_file")
    return stg.normalize_source_names(df)


def clean_layer_from_trips(spark: SparkSession, tables_dir: str, year: int = YEAR,
                           label: str = "clean") -> CleanLayer:
    """Build and store the clean layer of ``year`` from every record of the trip table."""
    return cl.build_clean_layer(raw_trips(spark, tables_dir), new_warehouse(spark, label), year)


# Staging and its parts ---------------------------------------------------------------


def stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored staging table ``stg_trip_2025`` built from every trip record."""
    layer = CleanLayer(new_warehouse(spark, "stage"), YEAR)
    write_staging(raw_trips(spark, tables_dir), layer)
    return layer.staging()


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip record with its ``trip_hash`` over the 20 source values."""
    src = read_table(spark, tables_dir, TRIPS)
    raw = stg.normalize_source_names(src)
    return raw.select(*[raw[n].alias(o) for n, o in zip(raw.columns, src.columns, strict=True)],
                      stg.trip_fingerprint(raw).alias("trip_hash"))


def clean_trip_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record cleaned by the staging rules, no filter or dedupe."""
    return stg.clean_trip_values(raw_trips(spark, tables_dir, True), keep=["source_file"])


def filter_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records that pass the staging rules, copies kept."""
    return stg.filter_valid_trips(raw_trips(spark, tables_dir, True), keep=["source_file"])


def dedupe_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw tuple with its copy count, before any filter."""
    return stg.dedupe_by_fingerprint(raw_trips(spark, tables_dir))


def staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quarantine of the distinct raw tuples staging drops, with a reason."""
    layer = CleanLayer(new_warehouse(spark, "rejects"), YEAR)
    cl.write_rejects(raw_trips(spark, tables_dir), layer)
    return layer.rejects()


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of December 2025 by pickup date, read from stored staging."""
    return stg.filter_period(stage_trips(spark, tables_dir), YEAR, 12)


# Dimensions and fact -----------------------------------------------------------------


def _staged_dimensions(spark: SparkSession, tables_dir: str) -> CleanLayer:
    """Staging and the four dimensions, without the fact table."""
    layer = CleanLayer(new_warehouse(spark, "dimensions"), YEAR)
    write_staging(raw_trips(spark, tables_dir), layer)
    cl.write_dimensions(layer)
    return layer


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _staged_dimensions(spark, tables_dir).dimension(name)


def dim_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vendor dimension of the 2025 clean layer."""
    return _dimension(spark, tables_dir, "dim_vendor")


def dim_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payment-type dimension of the 2025 clean layer."""
    return _dimension(spark, tables_dir, "dim_payment_type")


def dim_pickup_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pickup-location dimension of the 2025 clean layer."""
    return _dimension(spark, tables_dir, "dim_pickup_location")


def dim_dropoff_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dropoff-location dimension of the 2025 clean layer."""
    return _dimension(spark, tables_dir, "dim_dropoff_location")


def fact_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 2025 fact table, partitioned by ``trip_month``."""
    return clean_layer_from_trips(spark, tables_dir).fact()


# Reports -----------------------------------------------------------------------------


def vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean distance and mean total per vendor name over the 2025 fact table."""
    layer = clean_layer_from_trips(spark, tables_dir)
    return reports.vendor_summary(layer.fact(), layer.dimension("dim_vendor"))


def monthly_vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor summary per calendar month of pickup."""
    layer = clean_layer_from_trips(spark, tables_dir)
    return reports.monthly_vendor_summary(layer.fact(), layer.dimension("dim_vendor"))


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean total per payment-type name over the 2025 fact table."""
    layer = clean_layer_from_trips(spark, tables_dir)
    return reports.payment_summary(layer.fact(), layer.dimension("dim_payment_type"))


def overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row totals of the 2025 fact table."""
    return reports.overall_summary(clean_layer_from_trips(spark, tables_dir).fact())


def pickup_location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean distance and mean total per pickup zone."""
    layer = clean_layer_from_trips(spark, tables_dir)
    return reports.pickup_location_summary(layer.fact(), layer.dimension("dim_pickup_location"))


def zone_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean distance and mean total per (pickup zone, dropoff zone) pair."""
    layer = clean_layer_from_trips(spark, tables_dir)
    return reports.zone_pair_summary(layer.fact(), layer.dimension("dim_pickup_location"),
                                     layer.dimension("dim_dropoff_location"))


def trip_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and measure sums for every cross of the four dimension names, with subtotals."""
    layer = clean_layer_from_trips(spark, tables_dir)
    return reports.trip_cube(layer.fact(), layer.dimensions())


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, total takings and mean duration per pickup date."""
    return reports.daily_trip_summary(clean_layer_from_trips(spark, tables_dir).fact())


def enrich_with_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows labelled with vendor and payment-type names."""
    layer = clean_layer_from_trips(spark, tables_dir)
    return reports.enrich_with_dimensions(layer.fact(), layer.dimension("dim_vendor"),
                                          layer.dimension("dim_payment_type"))


def fact_sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 20-row preview of the fact table."""
    return reports.fact_sample_rows(clean_layer_from_trips(spark, tables_dir).fact())


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the stored staging and fact tables."""
    return cl.table_row_counts(clean_layer_from_trips(spark, tables_dir))


def dimension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member counts of the four stored dimensions."""
    return cl.dimension_counts(_staged_dimensions(spark, tables_dir))




# Profiles of the monthly files ---------------------------------------------------------


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIPS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per source column of each monthly file."""
    return profiles.null_counts(_trips(spark, tables_dir))


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values per source column of each monthly file."""
    return profiles.null_percentages(_trips(spark, tables_dir))


def columns_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns with missing values, per monthly file."""
    return profiles.columns_with_nulls(_trips(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-record copies beyond the first within each monthly file."""
    return profiles.duplicate_count(_trips(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surplus whole-record copies within each monthly file."""
    return profiles.duplicate_rows(_trips(spark, tables_dir))


def bad_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose dropoff is not after their pickup."""
    return profiles.bad_time_order(_trips(spark, tables_dir))


def negative_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a negative fare, total, tip or toll."""
    return profiles.negative_amounts(_trips(spark, tables_dir))


def non_positive_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose passenger count is zero or negative."""
    return profiles.non_positive_passengers(_trips(spark, tables_dir))


def missing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records lacking a pickup or dropoff zone."""
    return profiles.missing_locations(_trips(spark, tables_dir))


def erroneous_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing any of the nine impossible-value tests."""
    return profiles.erroneous_rows(_trips(spark, tables_dir))


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of erroneous records per monthly file."""
    return profiles.error_rate(_trips(spark, tables_dir))


def profile_raw_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole data-quality profile of each monthly file in one row."""
    return profiles.profile_raw_months(_trips(spark, tables_dir))


# Copies, late records and files ----------------------------------------------------------


def off_period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records filed under a month other than their pickup month, per file and pickup month."""
    t = _trips(spark, tables_dir).where(F.col("tpep_pickup_datetime").isNotNull())
    py = F.year("tpep_pickup_datetime")
    pm = F.month("tpep_pickup_datetime")
    return (t.where((py != trip_files.file_year("source_file"))
                    | (pm != trip_files.file_month("source_file")))
            .groupBy("source_file", py.cast("int").alias("pickup_year"),
                     pm.cast("int").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("records")))


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tuples held by two or more records, with their copy and file counts."""
    return profiles.cross_file_duplicates(_trips(spark, tables_dir))


def approx_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raw tuples per monthly file and overall."""
    t = _trips(spark, tables_dir)
    return profiling_ops.approx_distinct(t, "source_file", profiles.tuple_hash64(t))


def median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact upper-median fill values of passenger count, distance and fare."""
    return imputation.upper_medians(_trips(spark, tables_dir), GAPPY_MEASURES)


def approx_median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate upper-median fill values, for very large inputs."""
    return imputation.approx_upper_medians(_trips(spark, tables_dir), GAPPY_MEASURES)


def impute_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with gaps in passenger count, distance and fare filled by upper medians."""
    t = _trips(spark, tables_dir).select("source_file", *GAPPY_MEASURES)
    fills = imputation.fill_values(imputation.upper_medians(t, GAPPY_MEASURES))
    return imputation.impute(t, fills)


GAPPY_MEASURES = ["passenger_count", "trip_distance", "fare_amount"]


# Files, names and schemas ----------------------------------------------------------------

TRIPS_2024 = "yellow_trips_2024"


def scan_monthly_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the yellow files of January to April 2025."""
    return trip_files.scan_monthly_parquet(_trips(spark, tables_dir), "yellow", YEAR, [1, 2, 3, 4])


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source column -> snake-case name, per trip table."""
    rows = []
    for name in (TRIPS, TRIPS_2024):
        rows += schemas.name_mapping_rows(name, read_table(spark, tables_dir, name),
                                          exclude=["source_file"])
    return spark.createDataFrame(
        rows, "table_name string, source_column string, normalized_column string")


def compare_file_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type of each normalized column in the 2024 and 2025 files, and whether it drifts."""
    types = {
        "2024": schemas.column_types(read_table(spark, tables_dir, TRIPS_2024), ["source_file"]),
        "2025": schemas.column_types(read_table(spark, tables_dir, TRIPS), ["source_file"]),
    }
    return spark.createDataFrame(
        schemas.drift_report(types, "2024", "2025"),
        "column_name string, type_2024 string, type_2025 string, drift boolean")


def _with_period(df: DataFrame) -> DataFrame:
    return (stg.normalize_source_names(df)
            .withColumn("source_year", trip_files.file_year("source_file"))
            .withColumn("source_month", trip_files.file_month("source_file"))
            .drop("source_file"))


def union_drifted_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2024 and 2025 records unioned by normalized name, types widened."""
    frames = [_with_period(read_table(spark, tables_dir, TRIPS_2024)),
              _with_period(_trips(spark, tables_dir))]
    return schemas.union_by_name(frames, [*RAW_COLUMNS, "source_year", "source_month"])


def missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of each loaded (dataset, year) with no record filed under them."""
    files = (_trips(spark, tables_dir).select("source_file")
             .unionByName(read_table(spark, tables_dir, TRIPS_2024).select("source_file")))
    return profiles.missing_periods(files)


# Requests, landing and the raw layer --------------------------------------------------------

REQUESTS = "ingest_requests"
CATALOGUE = "trip_files"


def run_timestamp() -> str:
    """One naive-UTC ingestion time for a whole run."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def published_files(spark: SparkSession, tables_dir: str) -> PublishedFiles:
    """The monthly files of 2024 and 2025 as published, with their catalogue."""
    return PublishedFiles({YEAR: read_table(spark, tables_dir, TRIPS),
                           2024: read_table(spark, tables_dir, TRIPS_2024)},
                          read_table(spark, tables_dir, CATALOGUE))


def _request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS)


def validate_ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request with defaults filled in, checked before any file is read."""
    return requests.validate_ingest_requests(_request_log(spark, tables_dir))


def land_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download-or-reuse decision per requested period; downloads land in a fresh landing area."""
    published = published_files(spark, tables_dir)
    decisions = requests.period_decisions(_request_log(spark, tables_dir), published.catalogue)
    landing = LandingArea(spark, fresh_dir(spark, "landing"))
    wanted = (decisions.where(F.col("action") == "download")
              .select("year", "file_name").distinct().collect())
    for year in sorted({r["year"] for r in wanted}):
        files = [r["file_name"] for r in wanted if r["year"] == year]
        records = published.records(year, files)
        if records is not None:
            landing.land(records, files)
    return decisions.select("request_id", "seq", "file_name", "action")


def _replayed_raw(spark: SparkSession, tables_dir: str, after_request=None) -> RawLayer:
    root = fresh_dir(spark, "raw")
    raw = RawLayer(spark, f"{root}/yellow")
    replay_raw_load(spark, _request_log(spark, tables_dir), published_files(spark, tables_dir),
                    raw, LandingArea(spark, f"{root}/landing"), run_timestamp(),
                    after_request=after_request)
    return raw


def load_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after replaying every logged request in order."""
    return _replayed_raw(spark, tables_dir).read()


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per period by the replayed raw load."""
    return _replayed_raw(spark, tables_dir).row_counts()


def trigger_clean_after_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw-load runs start the clean build; each trigger runs it during the replay."""
    log = _request_log(spark, tables_dir)
    catalogue = read_table(spark, tables_dir, CATALOGUE)
    decisions = requests.trigger_clean_after_raw(log, catalogue)
    triggers = {r["request_id"]: (r["clean_year"], r["clean_dataset"]) for r in
                decisions.where(F.col("triggers_clean")).collect()}
    holder: dict[str, RawLayer] = {}

    def after_request(request_id: int) -> None:
        year, _dataset = triggers[request_id]
        wh.build_clean_layer_from_raw(holder["raw"], new_warehouse(spark, "clean"), year)

    root = fresh_dir(spark, "raw")
    holder["raw"] = RawLayer(spark, f"{root}/yellow")
    replay_raw_load(spark, log, published_files(spark, tables_dir), holder["raw"],
                    LandingArea(spark, f"{root}/landing"), run_timestamp(),
                    after_request=after_request, hooked=triggers)
    return decisions.select("request_id", "completed", "triggers_clean", "clean_year",
                            "clean_dataset")


def load_raw_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March 2025 loaded twice into a raw table: its rows once, other periods untouched."""
    raw = RawLayer(spark, fresh_dir(spark, "raw"))
    published = published_files(spark, tables_dir)
    ts = run_timestamp()
    load_files(raw, published, YEAR, [trip_files.file_name("yellow", YEAR, 2)], ts)
    march = [trip_files.file_name("yellow", YEAR, 3)]
    load_files(raw, published, YEAR, march, ts)
    load_files(raw, published, YEAR, march, ts)
    return raw.read([YEAR]).where(F.col("source_month") == 3)


def add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """May 2025 records under snake-case names with the four lineage columns."""
    published = published_files(spark, tables_dir)
    records = published.records(YEAR, [trip_files.file_name("yellow", YEAR, 5)])
    return with_lineage(records, published.catalogue, run_timestamp())


def _raw_year(spark: SparkSession, tables_dir: str, year: int = YEAR) -> RawLayer:
    raw = RawLayer(spark, fresh_dir(spark, "raw"))
    files = [trip_files.file_name("yellow", year, m) for m in range(1, 13)]
    load_files(raw, published_files(spark, tables_dir), year, files, run_timestamp())
    return raw


def union_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve 2025 periods of a raw layer, unioned by name; fails if one is absent."""
    return wh.union_months(_raw_year(spark, tables_dir), YEAR)


def build_clean_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the 2025 clean layer from a raw layer of every 2025 file; rows per table."""
    layer = wh.build_clean_layer_from_raw(_raw_year(spark, tables_dir),
                                          new_warehouse(spark, "clean"), YEAR)
    return wh.clean_table_counts(layer)


def layer_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw periods and clean tables with row counts, after the replayed load and a clean build."""
    raw = _replayed_raw(spark, tables_dir)
    layer = wh.build_clean_layer_from_raw(raw, new_warehouse(spark, "clean"), YEAR)
    return wh.layer_inventory(raw, layer)


def _build_warehouse(spark: SparkSession, tables_dir: str, raw: RawLayer | None = None,
                     dataset: str = "yellow", year: int = YEAR,
                     months: list[int] | None = None) -> tuple[RawLayer, CleanLayer]:
    months = wh.validate_build_request(
        dataset, year, list(range(1, 13)) if months is None else months)
    root = fresh_dir(spark, "warehouse")
    raw = raw or RawLayer(spark, f"{root}/raw/{dataset}")
    request = spark.createDataFrame(
        [(0, dt.datetime(2000, 1, 1), dataset, year, months, False, None)],
        "request_id bigint, requested_at timestamp_ntz, dataset string, year int, "
        "months array<int>, force_download boolean, batch_size int")
    replay_raw_load(spark, request, published_files(spark, tables_dir), raw,
                    LandingArea(spark, f"{root}/landing"), run_timestamp(), resume=False)
    layer = wh.build_clean_layer_from_raw(raw, Warehouse(spark, root), year, wh.audit_or_fail)
    wh.publish_by_date(layer, f"warehouse_{uuid.uuid4().hex[:8]}")
    return raw, layer


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole 2025 build; returns the stored fact table."""
    return _build_warehouse(spark, tables_dir)[1].fact()


def acceptance_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance checks of a full build, after the replayed raw load and a 2025 build."""
    raw = _replayed_raw(spark, tables_dir)
    raw, layer = _build_warehouse(spark, tables_dir, raw=raw)
    return wh.acceptance_checks(raw, layer, YEAR)


# Audits, publication and sinks ------------------------------------------------------------


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys in the built 2025 clean layer (empty on a sound build)."""
    return audits.check_unique(clean_layer_from_trips(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of required clean-layer columns (all zero on a sound build)."""
    return audits.check_not_null(clean_layer_from_trips(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned fact keys per dimension (all zero on a sound build)."""
    return audits.check_foreign_keys(clean_layer_from_trips(spark, tables_dir))


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the raw records of each pickup month after a full 2025 build."""
    raw = _raw_year(spark, tables_dir)
    layer = wh.build_clean_layer_from_raw(raw, new_warehouse(spark, "clean"), YEAR)
    records = raw.read([YEAR])
    cl.write_rejects(records, layer)
    return audits.reconcile_layers(records, layer)


def publish_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table registered for date-range reads, with statistics, read back."""
    layer = clean_layer_from_trips(spark, tables_dir)
    table = wh.publish_by_date(layer, f"warehouse_{uuid.uuid4().hex[:8]}")
    return table.select(*FACT_COLUMNS, F.col("trip_month").cast("int"))


def load_fact_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and key range per month of the fact table stored by ``trip_month``."""
    return wh.fact_month_ranges(clean_layer_from_trips(spark, tables_dir))


def sink_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging written to a named table with replace, replace, then append, read back."""
    staging = stage_trips(spark, tables_dir)
    database = f"sink_{uuid.uuid4().hex[:8]}"
    location = fresh_dir(spark, database)
    name = f"{database}.stg_trip_{YEAR}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    write_table(staging, name, "replace")
    write_table(staging, name, "replace")
    write_table(staging, name, "append")
    return spark.table(name)


# Streams ----------------------------------------------------------------------------------


def _land_in_order(landing: LandingArea, published: PublishedFiles, months: list[int]) -> None:
    """Land 2025 files one month at a time, so the stream sees them in file order."""
    for m in months:
        name = trip_files.file_name("yellow", YEAR, m)
        landing.land(published.records(YEAR, [name]), [name])


def _record_schema(spark: SparkSession, tables_dir: str):
    return _trips(spark, tables_dir).drop("source_file").schema


def stream_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table fed by a stream of arriving files; restarted half-way, each file once."""
    root = fresh_dir(spark, "stream-raw")
    landing = LandingArea(spark, f"{root}/landing")
    published = published_files(spark, tables_dir)
    schema = _record_schema(spark, tables_dir)
    for wave in (list(range(1, 7)), list(range(7, 13))):
        _land_in_order(landing, published, wave)
        run_raw_ingest(spark, landing.root, schema, published.catalogue, f"{root}/raw",
                       f"{root}/checkpoint")
    return read_streamed_raw(spark, f"{root}/raw")


def _staged_stream(spark: SparkSession, tables_dir: str) -> str:
    root = fresh_dir(spark, "stream-stage")
    landing = LandingArea(spark, f"{root}/landing")
    published = published_files(spark, tables_dir)
    schema = _record_schema(spark, tables_dir)
    for wave in (list(range(1, 7)), list(range(7, 13))):
        _land_in_order(landing, published, wave)
        run_stage_stream(spark, landing.root, schema, f"{root}/staging", f"{root}/daily",
                         f"{root}/checkpoint")
    return root


def stream_stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging maintained by a stream of arriving records, each fingerprint once."""
    return read_streamed_staging(spark, f"{_staged_stream(spark, tables_dir)}/staging")


def stream_daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of staged trips per pickup date, kept while records stream in."""
    return read_daily_counts(spark, f"{_staged_stream(spark, tables_dir)}/daily")


# Further reads of the warehouse ---------------------------------------------------------------


def fact_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows picked up from 1 March to 14 April 2025, read from those month folders only."""
    return clean_layer_from_trips(spark, tables_dir).fact_between("2025-03-01", "2025-04-15")


def pickup_zone_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and share of each pickup zone per monthly file, to size the hot zone."""
    return profiles.pickup_zone_share(_trips(spark, tables_dir))


def grow_warehouse_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table of 2025 after its twelve files were added one by one."""
    layer = GrowingLayer(new_warehouse(spark, "growing"), YEAR)
    trips = raw_trips(spark, tables_dir, keep_source_file=True)
    for month in range(1, 13):
        name = trip_files.file_name("yellow", YEAR, month)
        layer.add_month(month, trips.where(F.col("source_file") == name).drop("source_file"))
    return layer.fact()


def taxis_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most taxis carrying passengers at one moment of each hour of 2025."""
    return analyses.taxis_in_use(clean_layer_from_trips(spark, tables_dir).fact(), YEAR)


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and day of December 2025, beside those expected from earlier months."""
    return analyses.forecast_zone_demand(clean_layer_from_trips(spark, tables_dir), 12)
