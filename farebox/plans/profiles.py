"""Data-quality profile of each monthly trip file, under source column names.

The profile runs on raw records as they arrive (grouped by ``source_file``):
missing values per column, whole-record copies within a file, and nine
impossible-value tests. A comparison with a missing value is false, so a
missing time or amount is never flagged by these tests. These are profiling
flags, not staging rejects: staging keeps zero passengers and negative tips
but drops records without times, distance or zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small
from farebox.functions.money import missing, nan_to_null
from farebox.operators import profiling
from farebox.plans.trip_schema import SOURCE_COLUMNS, SOURCE_FILE
from farebox.sources.trip_files import file_dataset, file_month, file_year


def _num(c: str) -> Column:
    return nan_to_null(c)


def bad_time_order_test() -> Column:
    return F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime")


def negative_amount_test() -> Column:
    return ((_num("fare_amount") < 0) | (_num("total_amount") < 0)
            | (_num("tip_amount") < 0) | (_num("tolls_amount") < 0))


def non_positive_passengers_test() -> Column:
    return F.col("passenger_count") <= 0


def missing_location_test() -> Column:
    return F.col("PULocationID").isNull() | F.col("DOLocationID").isNull()


def erroneous_test() -> Column:
    """Any of the nine tests; a test on a missing value counts as false."""
    tests = [
        bad_time_order_test(),
        _num("trip_distance") < 0,
        _num("fare_amount") < 0,
        _num("total_amount") < 0,
        _num("tip_amount") < 0,
        _num("tolls_amount") < 0,
        non_positive_passengers_test(),
        F.col("PULocationID").isNull(),
        F.col("DOLocationID").isNull(),
    ]
    out = None
    for t in tests:
        t = F.coalesce(t, F.lit(False))
        out = t if out is None else out | t
    return out


def _records(trips: DataFrame) -> DataFrame:
    return trips.select(*SOURCE_COLUMNS, SOURCE_FILE)


def null_counts(trips: DataFrame) -> DataFrame:
    """``source_file, column_name, null_count`` for all 20 source columns."""
    return profiling.null_counts(trips, SOURCE_FILE, SOURCE_COLUMNS)


def null_percentages(trips: DataFrame) -> DataFrame:
    """``source_file, column_name, null_pct`` for all 20 source columns."""
    return profiling.null_percentages(trips, SOURCE_FILE, SOURCE_COLUMNS)


def columns_with_nulls(trips: DataFrame) -> DataFrame:
    """The ``null_counts`` rows with at least one missing value."""
    return null_counts(trips).where(F.col("null_count") > 0)


def duplicate_count(trips: DataFrame) -> DataFrame:
    """``source_file, duplicate_rows``: copies beyond the first within each file."""
    return profiling.duplicate_counts(trips, SOURCE_FILE, SOURCE_COLUMNS)


def duplicate_rows(trips: DataFrame) -> DataFrame:
    """The surplus copies within each file: k equal records yield k - 1 rows."""
    return profiling.surplus_copies(_records(trips), SOURCE_FILE, SOURCE_COLUMNS)


def bad_time_order(trips: DataFrame) -> DataFrame:
    return _records(trips).where(bad_time_order_test())


def negative_amounts(trips: DataFrame) -> DataFrame:
    return _records(trips).where(negative_amount_test())


def non_positive_passengers(trips: DataFrame) -> DataFrame:
    return _records(trips).where(non_positive_passengers_test())


def missing_locations(trips: DataFrame) -> DataFrame:
    return _records(trips).where(missing_location_test())


def erroneous_rows(trips: DataFrame) -> DataFrame:
    return _records(trips).where(erroneous_test())


def _pct(part: Column, whole: Column) -> Column:
    return F.round(F.lit(100.0) * part / whole, 4)


def error_rate(trips: DataFrame) -> DataFrame:
    """``source_file, row_count, erroneous_count, error_pct`` (4 decimals)."""
    return (trips.groupBy(SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(erroneous_test()).alias("erroneous_count"))
            .withColumn("error_pct", _pct(F.col("erroneous_count"), F.col("row_count"))))


def profile_raw_months(trips: DataFrame) -> DataFrame:
    """The whole profile of each file in one row.

    Row counts, test counts and per-column missing counts come from one
    partial aggregate; copies need their own grouping on the full tuple.
    """
    flags = trips.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(bad_time_order_test()).alias("bad_time_order"),
        F.count_if(negative_amount_test()).alias("negative_amounts"),
        F.count_if(non_positive_passengers_test()).alias("non_positive_passengers"),
        F.count_if(missing_location_test()).alias("missing_locations"),
        F.count_if(erroneous_test()).alias("erroneous_rows"),
        *[F.max(F.when(missing(F.col(c), trips.schema[c].dataType), 1)
                .otherwise(0)).alias(f"__m{i}") for i, c in enumerate(SOURCE_COLUMNS)],
    )
    gappy = sum((F.col(f"__m{i}") for i in range(len(SOURCE_COLUMNS))), F.lit(0))
    dups = duplicate_count(trips)
    return (flags.join(dups, SOURCE_FILE, "left")
            .select(SOURCE_FILE, "row_count", gappy.cast("int").alias("columns_with_nulls"),
                    F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
                    "bad_time_order", "negative_amounts", "non_positive_passengers",
                    "missing_locations", "erroneous_rows",
                    _pct(F.col("erroneous_rows"), F.col("row_count")).alias("error_pct")))


def _tuple_key(trips: DataFrame) -> list[Column]:
    """The 20 source values compared as the fingerprint does: NaN as NULL, NULL flag as ''."""
    key = profiling.copy_key(trips, SOURCE_COLUMNS)
    return [F.coalesce(F.col("store_and_fwd_flag"), F.lit("")).alias("store_and_fwd_flag")
            if c == "store_and_fwd_flag" else k for c, k in zip(SOURCE_COLUMNS, key, strict=True)]


def tuple_hash64(trips: DataFrame) -> Column:
    """A 64-bit hash of the 20 source values, equal for copies (for sketches)."""
    return F.xxhash64(*_tuple_key(trips))


def cross_file_duplicates(trips: DataFrame) -> DataFrame:
    """Raw tuples held by two or more records: copies, file count, first and last file.

    Hashes tell which records have copies at all, and only these are compared. Two
    partial aggregates follow: per (tuple, file), then per tuple, so a tuple with
    a billion copies still shuffles one row per task.
    """
    trips = profiling.repeated_records(trips, _tuple_key(trips))
    shown = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
             "cbd_congestion_fee", "store_and_fwd_flag"]
    key_names = [c for c in SOURCE_COLUMNS if c not in shown]
    shown_keys = [k.alias(f"__k_{c}") for c, k in zip(SOURCE_COLUMNS, _tuple_key(trips), strict=True)
                  if c in shown]
    per_file = trips.groupBy(*key_names, *shown_keys, SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("__n"), *[F.max(c).alias(c) for c in shown])
    per_tuple = per_file.groupBy(*key_names, *[f"__k_{c}" for c in shown]).agg(
        F.sum("__n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("file_count"),
        F.min(SOURCE_FILE).alias("first_file"),
        F.max(SOURCE_FILE).alias("last_file"),
        *[F.max(c).alias(c) for c in shown])
    return (per_tuple.where(F.col("copies") >= 2)
            .select(*SOURCE_COLUMNS, "copies", "file_count", "first_file", "last_file"))


def missing_periods(files: DataFrame) -> DataFrame:
    """``dataset, year, month`` for every month 1..12 of a loaded year with no record.

    ``files`` holds one ``source_file`` per record; it is reduced to distinct
    periods first, so the month grid is built from a handful of rows.
    """
    periods = files.select(SOURCE_FILE).distinct().select(file_dataset(SOURCE_FILE).alias("dataset"),
                           file_year(SOURCE_FILE).alias("year"),
                           file_month(SOURCE_FILE).alias("month")).distinct()
    grid = (periods.select("dataset", "year").distinct()
            .select("dataset", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    return grid.join(periods, ["dataset", "year", "month"], "left_anti").select(
        "dataset", F.col("year").cast("int"), F.col("month").cast("int"))


def pickup_zone_share(trips: DataFrame) -> DataFrame:
    """``source_file, pickup_zone, records, share_pct`` for every zone of every file.

    Shows how concentrated pickups are (one zone holds about a tenth of the
    trips) before anyone keys a shuffle on the zone. Both aggregates are
    partial, so the hot zone itself costs one row per task.
    """
    per_zone = trips.groupBy(SOURCE_FILE, F.col("PULocationID").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("records"))
    per_file = trips.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("__rows"))
    return (per_zone.join(broadcast_if_small(per_file), SOURCE_FILE)
            .select(SOURCE_FILE, "pickup_zone", "records",
                    (F.lit(100.0) * F.col("records") / F.col("__rows")).alias("share_pct")))
