"""DuckDB SQL stating what the file profiles and file-level queries return (test oracles)."""

from __future__ import annotations

from farebox.plans.warehouse_sql import _DOUBLES, _SOURCE

_ALL = ", ".join(_SOURCE) + ", source_file"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"({c} IS NULL)"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c)})"
    f" AS BIGINT) AS null_count FROM yellow_trips GROUP BY source_file" for c in _SOURCE)

NULL_PERCENTAGES_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {_missing(c)})"
    f" / count(*) AS null_pct FROM yellow_trips GROUP BY source_file" for c in _SOURCE)

COLUMNS_WITH_NULLS_SQL = f"SELECT * FROM ({NULL_COUNTS_SQL}) WHERE null_count > 0"

_KEY = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS k_{c}" if c in _DOUBLES
                 else f"{c} AS k_{c}" for c in _SOURCE)
_GROUPS = (f"g AS (SELECT source_file, {', '.join('k_' + c for c in _SOURCE)},"
           f" {', '.join(f'max({c}) AS {c}' if c in _DOUBLES else f'any_value({c}) AS {c}' for c in _SOURCE)},"
           f" count(*) AS copies FROM (SELECT *, {_KEY} FROM yellow_trips)"
           f" GROUP BY source_file, {', '.join('k_' + c for c in _SOURCE)})")

DUPLICATE_COUNT_SQL = (f"WITH {_GROUPS} SELECT source_file,"
                       " CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows FROM g"
                       " GROUP BY source_file")

DUPLICATE_ROWS_SQL = (f"WITH {_GROUPS} SELECT {', '.join('g.' + c for c in _SOURCE)}, g.source_file"
                      " FROM g, generate_series(2, g.copies) AS s(i) WHERE g.copies > 1")

_BAD_TIME = "tpep_dropoff_datetime <= tpep_pickup_datetime"
_NEGATIVE = "(fare_amount < 0 OR total_amount < 0 OR tip_amount < 0 OR tolls_amount < 0)"
_NON_POSITIVE = "passenger_count <= 0"
_MISSING_LOC = "(PULocationID IS NULL OR DOLocationID IS NULL)"
_ERRONEOUS = (f"(coalesce({_BAD_TIME}, false) OR coalesce(trip_distance < 0, false)"
              f" OR coalesce({_NEGATIVE}, false) OR coalesce({_NON_POSITIVE}, false)"
              f" OR {_MISSING_LOC})")

BAD_TIME_ORDER_SQL = f"SELECT {_ALL} FROM yellow_trips WHERE {_BAD_TIME}"
NEGATIVE_AMOUNTS_SQL = f"SELECT {_ALL} FROM yellow_trips WHERE {_NEGATIVE}"
NON_POSITIVE_PASSENGERS_SQL = f"SELECT {_ALL} FROM yellow_trips WHERE {_NON_POSITIVE}"
MISSING_LOCATIONS_SQL = f"SELECT {_ALL} FROM yellow_trips WHERE {_MISSING_LOC}"
ERRONEOUS_ROWS_SQL = f"SELECT {_ALL} FROM yellow_trips WHERE {_ERRONEOUS}"

ERROR_RATE_SQL = ("SELECT source_file, CAST(count(*) AS BIGINT) AS row_count,"
                  f" CAST(count(*) FILTER (WHERE {_ERRONEOUS}) AS BIGINT) AS erroneous_count,"
                  f" round(100.0 * count(*) FILTER (WHERE {_ERRONEOUS}) / count(*), 4) AS error_pct"
                  " FROM yellow_trips GROUP BY source_file")

PROFILE_RAW_MONTHS_SQL = (
    f"WITH n AS ({NULL_COUNTS_SQL}), d AS ({DUPLICATE_COUNT_SQL}),"
    " c AS (SELECT source_file, CAST(count(*) FILTER (WHERE null_count > 0) AS INTEGER) AS k"
    " FROM n GROUP BY source_file),"
    " f AS (SELECT source_file, CAST(count(*) AS BIGINT) AS row_count,"
    f" CAST(count(*) FILTER (WHERE {_BAD_TIME}) AS BIGINT) AS bad_time_order,"
    f" CAST(count(*) FILTER (WHERE {_NEGATIVE}) AS BIGINT) AS negative_amounts,"
    f" CAST(count(*) FILTER (WHERE {_NON_POSITIVE}) AS BIGINT) AS non_positive_passengers,"
    f" CAST(count(*) FILTER (WHERE {_MISSING_LOC}) AS BIGINT) AS missing_locations,"
    f" CAST(count(*) FILTER (WHERE {_ERRONEOUS}) AS BIGINT) AS erroneous_rows"
    " FROM yellow_trips GROUP BY source_file)"
    " SELECT f.source_file, f.row_count, c.k AS columns_with_nulls, d.duplicate_rows,"
    " f.bad_time_order, f.negative_amounts, f.non_positive_passengers, f.missing_locations,"
    " f.erroneous_rows, round(100.0 * f.erroneous_rows / f.row_count, 4) AS error_pct"
    " FROM f JOIN c USING (source_file) JOIN d USING (source_file)")

OFF_PERIOD_TRIPS_SQL = (
    "SELECT source_file, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,"
    " CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,"
    " CAST(count(*) AS BIGINT) AS records FROM yellow_trips"
    " WHERE tpep_pickup_datetime IS NOT NULL AND (year(tpep_pickup_datetime)"
    " <> CAST(substr(source_file, 17, 4) AS INTEGER) OR month(tpep_pickup_datetime)"
    " <> CAST(substr(source_file, 22, 2) AS INTEGER)) GROUP BY 1, 2, 3")

_FP_KEY = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS k_{c}" if c in _DOUBLES
    else (f"coalesce({c}, '') AS k_{c}" if c == "store_and_fwd_flag" else f"{c} AS k_{c}")
    for c in _SOURCE)

CROSS_FILE_DUPLICATES_SQL = (
    f"WITH t AS (SELECT *, {_FP_KEY} FROM yellow_trips) SELECT "
    + ", ".join(f"max({c}) AS {c}" if c in _DOUBLES or c == "store_and_fwd_flag"
                else f"k_{c} AS {c}" for c in _SOURCE)
    + ", CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT)"
    " AS file_count, min(source_file) AS first_file, max(source_file) AS last_file FROM t"
    f" GROUP BY {', '.join('k_' + c for c in _SOURCE)} HAVING count(*) >= 2")

ROW_FINGERPRINT_SQL = (
    "SELECT " + _ALL + ", md5(concat_ws('|', " + ", ".join(
        f"coalesce(CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS VARCHAR), '')"
        if c in _DOUBLES else f"coalesce(CAST({c} AS VARCHAR), '')" for c in _SOURCE)
    + ")) AS trip_hash FROM yellow_trips")


def _upper_median(c: str, cast: str = "DOUBLE") -> str:
    present = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _DOUBLES else "")
    return (f"SELECT '{c}' AS column_name, list_sort(list(CAST({c} AS DOUBLE))"
            f" FILTER (WHERE {present}))[CAST(floor(count(*) FILTER (WHERE {present}) / 2)"
            f" AS BIGINT) + 1] AS fill_value, CAST(count(*) FILTER (WHERE NOT ({present}))"
            f" AS BIGINT) AS missing_count FROM yellow_trips")


MEDIAN_FILL_VALUES_SQL = " UNION ALL ".join(
    _upper_median(c) for c in ["passenger_count", "trip_distance", "fare_amount"])

IMPUTE_TRIP_COLUMNS_SQL = (
    f"WITH m AS ({MEDIAN_FILL_VALUES_SQL}) SELECT source_file,"
    " coalesce(passenger_count, CAST((SELECT fill_value FROM m WHERE column_name ="
    " 'passenger_count') AS BIGINT)) AS passenger_count,"
    " coalesce(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END,"
    " (SELECT fill_value FROM m WHERE column_name = 'trip_distance')) AS trip_distance,"
    " coalesce(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END,"
    " (SELECT fill_value FROM m WHERE column_name = 'fare_amount')) AS fare_amount"
    " FROM yellow_trips")

SCAN_MONTHLY_PARQUET_SQL = (
    f"SELECT {_ALL} FROM yellow_trips WHERE source_file IN ("
    "'yellow_tripdata_2025-01.parquet', 'yellow_tripdata_2025-02.parquet',"
    " 'yellow_tripdata_2025-03.parquet', 'yellow_tripdata_2025-04.parquet')")

MISSING_PERIODS_SQL = (
    "WITH f AS (SELECT DISTINCT source_file FROM yellow_trips UNION SELECT DISTINCT source_file"
    " FROM yellow_trips_2024), p AS (SELECT DISTINCT split_part(source_file, '_tripdata_', 1)"
    " AS dataset, CAST(substr(split_part(source_file, '_tripdata_', 2), 1, 4) AS INTEGER) AS year,"
    " CAST(substr(split_part(source_file, '_tripdata_', 2), 6, 2) AS INTEGER) AS month FROM f),"
    " g AS (SELECT DISTINCT dataset, year, CAST(m AS INTEGER) AS month FROM p,"
    " range(1, 13) AS r(m)) SELECT dataset, year, month FROM g"
    " EXCEPT SELECT dataset, year, month FROM p")

UNION_DRIFTED_YEARS_SQL = (
    f"SELECT CAST(VendorID AS BIGINT) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,"
    " CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,"
    " CAST(RatecodeID AS DOUBLE) AS ratecode_id, store_and_fwd_flag,"
    " PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount,"
    " extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,"
    " congestion_surcharge, airport_fee, CAST(NULL AS DOUBLE) AS cbd_congestion_fee,"
    " CAST(substr(source_file, 17, 4) AS INTEGER) AS source_year,"
    " CAST(substr(source_file, 22, 2) AS INTEGER) AS source_month FROM yellow_trips_2024"
    " UNION ALL SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,"
    " CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),"
    " store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,"
    " tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,"
    " Airport_fee, cbd_congestion_fee, CAST(substr(source_file, 17, 4) AS INTEGER),"
    " CAST(substr(source_file, 22, 2) AS INTEGER) FROM yellow_trips")

PICKUP_ZONE_SHARE_SQL = (
    "SELECT source_file, PULocationID AS pickup_zone, CAST(count(*) AS BIGINT) AS records,"
    " 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share_pct"
    " FROM yellow_trips GROUP BY source_file, PULocationID")
