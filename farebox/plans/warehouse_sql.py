"""DuckDB SQL stating what the warehouse queries return, used as test oracles.

Each constant is one standalone query over the input tables registered as
views under their own names (``yellow_trips``, ...). Staging rules are
spelled out literally: cents from a double's shortest decimal text rounded
half away from zero, elapsed minutes rounded half away from zero, exact
decimal means rounded half away from zero.
"""

from __future__ import annotations

_DOUBLES = [
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee",
]
_SOURCE = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee",
]
_MONEY = [
    ("fare_amount", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("congestion_surcharge", "congestion_surcharge"), ("Airport_fee", "airport_fee"),
    ("cbd_congestion_fee", "cbd_congestion_fee"), ("total_amount", "total_amount"),
]


def _cents(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(18,2))"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_RAW_SELECT = ", ".join(_nan_null(c) if c in _DOUBLES else c for c in _SOURCE)

# Every trip record with NaN read as NULL.
RAW_TRIPS_CTE = f"raw_trips AS (SELECT {_RAW_SELECT}, source_file FROM yellow_trips)"

_HASH = "md5(concat_ws('|', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in _SOURCE) + "))"

_DURATION_CENTS = ("(sign(epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime)) * "
                   "((2 * abs(epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime)) + 600000)"
                   " // 1200000))")

CLEANED_SELECT = ", ".join([
    "CAST(VendorID AS INTEGER) AS vendor_id",
    "tpep_pickup_datetime AS pickup_datetime",
    "tpep_dropoff_datetime AS dropoff_datetime",
    "CASE WHEN passenger_count BETWEEN 1 AND 8 THEN CAST(passenger_count AS INTEGER) END"
    " AS passenger_count",
    f"CASE WHEN trip_distance >= 0 THEN {_cents('trip_distance')} END AS trip_distance",
    "CASE WHEN RatecodeID > 0 THEN CAST(RatecodeID AS INTEGER) END AS rate_code_id",
    "NULLIF(trim(store_and_fwd_flag, ' '), '') AS store_and_fwd_flag",
    "CASE WHEN PULocationID > 0 THEN CAST(PULocationID AS INTEGER) END AS pickup_location_id",
    "CASE WHEN DOLocationID > 0 THEN CAST(DOLocationID AS INTEGER) END AS dropoff_location_id",
    "CASE WHEN payment_type > 0 THEN CAST(payment_type AS INTEGER) ELSE 5 END"
    " AS payment_type_id",
    *[f"{_cents(f'coalesce({src}, 0)')} AS {dst}" for src, dst in _MONEY],
    "CAST(tpep_pickup_datetime AS DATE) AS trip_date",
    f"CAST(CAST({_DURATION_CENTS} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"
    " AS trip_duration_minutes",
])

STAGING_COLUMNS_SQL = ", ".join([
    "trip_hash", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
    "dropoff_location_id", "payment_type_id", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
    "cbd_congestion_fee", "total_amount", "trip_date", "trip_duration_minutes",
])

VALID_TRIP_SQL = ("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
                  " AND dropoff_datetime > pickup_datetime AND pickup_location_id IS NOT NULL"
                  " AND dropoff_location_id IS NOT NULL AND trip_distance IS NOT NULL"
                  " AND fare_amount >= 0 AND total_amount >= 0")

# Cleaned records with their fingerprint, copies kept, no filter.
CLEANED_CTE = (f"{RAW_TRIPS_CTE}, cleaned AS (SELECT source_file, {_HASH} AS trip_hash, "
               f"{CLEANED_SELECT} FROM raw_trips)")

# Staging: one row per distinct valid raw tuple.
STAGING_CTE = (f"{CLEANED_CTE}, stg AS (SELECT DISTINCT {STAGING_COLUMNS_SQL} FROM cleaned"
               f" WHERE {VALID_TRIP_SQL})")


def _dim_cte(name: str, id_col: str, label: str) -> str:
    return (f"dim_{name} AS (SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS {name}_key,"
            f" id AS {name}_id, {label} AS {name}_name FROM"
            f" (SELECT DISTINCT {id_col} AS id FROM stg WHERE {id_col} IS NOT NULL))")


_VENDOR_LABEL = "CASE id WHEN 1 THEN 'vendor_1' WHEN 2 THEN 'vendor_2' ELSE 'unknown_vendor' END"
_PAYMENT_LABEL = ("CASE id WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'"
                  " WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided_trip'"
                  " ELSE 'other_payment_type' END")

DIMENSIONS_CTE = ", ".join([
    _dim_cte("vendor", "vendor_id", _VENDOR_LABEL),
    _dim_cte("payment_type", "payment_type_id", _PAYMENT_LABEL),
    _dim_cte("pickup_location", "pickup_location_id", "'pickup_location_' || CAST(id AS VARCHAR)"),
    _dim_cte("dropoff_location", "dropoff_location_id",
             "'dropoff_location_' || CAST(id AS VARCHAR)"),
])

# Fact rows numbered by pickup date, then fingerprint.
FACT_CTE = (f"{STAGING_CTE}, {DIMENSIONS_CTE}, fact AS (SELECT"
            " CAST(row_number() OVER (ORDER BY s.trip_date, s.trip_hash) AS BIGINT) AS trip_key,"
            " s.trip_date, s.pickup_datetime, s.dropoff_datetime, v.vendor_key,"
            " p.payment_type_key, pu.pickup_location_key, d.dropoff_location_key,"
            " CAST(1 AS INTEGER) AS trip_count,"
            " CAST(s.trip_distance AS DECIMAL(12,2)) AS trip_distance,"
            " CAST(s.fare_amount AS DECIMAL(12,2)) AS fare_amount,"
            " CAST(s.tip_amount AS DECIMAL(12,2)) AS tip_amount,"
            " CAST(s.tolls_amount AS DECIMAL(12,2)) AS tolls_amount,"
            " CAST(s.total_amount AS DECIMAL(12,2)) AS total_amount,"
            " CAST(s.trip_duration_minutes AS DECIMAL(12,2)) AS trip_duration_minutes"
            " FROM stg s JOIN dim_vendor v ON s.vendor_id = v.vendor_id"
            " JOIN dim_payment_type p ON s.payment_type_id = p.payment_type_id"
            " JOIN dim_pickup_location pu ON s.pickup_location_id = pu.pickup_location_id"
            " JOIN dim_dropoff_location d ON s.dropoff_location_id = d.dropoff_location_id"
            " WHERE s.trip_date >= DATE '2025-01-01' AND s.trip_date < DATE '2026-01-01')")


def _mean2(x: str) -> str:
    """Exact mean of a cents column rounded half away from zero, as decimal(12,2)."""
    s = f"sum(CAST({x} * 100 AS HUGEINT))"
    n = f"count({x})"
    return (f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(20,0))"
            " * 0.01 AS DECIMAL(12,2))")


STAGE_TRIPS_SQL = f"WITH {STAGING_CTE} SELECT * FROM stg"

CLEAN_TRIP_VALUES_SQL = (f"WITH {CLEANED_CTE} SELECT source_file, "
                         + STAGING_COLUMNS_SQL.replace("trip_hash, ", "") + " FROM cleaned")

FILTER_VALID_TRIPS_SQL = (f"WITH {CLEANED_CTE} SELECT source_file, "
                          + STAGING_COLUMNS_SQL.replace("trip_hash, ", "")
                          + f" FROM cleaned WHERE {VALID_TRIP_SQL}")

DEDUPE_BY_FINGERPRINT_SQL = (f"WITH {CLEANED_CTE} SELECT {STAGING_COLUMNS_SQL},"
                             f" CAST(count(*) AS BIGINT) AS copies FROM cleaned"
                             f" GROUP BY ALL")

STAGING_REJECTS_SQL = (
    f"WITH {CLEANED_CTE}, d AS (SELECT {STAGING_COLUMNS_SQL}, CAST(count(*) AS BIGINT) AS copies"
    " FROM cleaned GROUP BY ALL) SELECT * FROM (SELECT *, CASE"
    " WHEN pickup_datetime IS NULL THEN 'missing_pickup'"
    " WHEN dropoff_datetime IS NULL THEN 'missing_dropoff'"
    " WHEN NOT (dropoff_datetime > pickup_datetime) THEN 'dropoff_not_after_pickup'"
    " WHEN pickup_location_id IS NULL THEN 'missing_pickup_location'"
    " WHEN dropoff_location_id IS NULL THEN 'missing_dropoff_location'"
    " WHEN trip_distance IS NULL THEN 'missing_distance'"
    " WHEN NOT (fare_amount >= 0) THEN 'negative_fare'"
    " WHEN NOT (total_amount >= 0) THEN 'negative_total' END AS reason FROM d)"
    " WHERE reason IS NOT NULL")

FILTER_PERIOD_SQL = (f"WITH {STAGING_CTE} SELECT * FROM stg WHERE trip_date >= DATE '2025-12-01'"
                     " AND trip_date < DATE '2026-01-01'")

DIM_VENDOR_SQL = f"WITH {STAGING_CTE}, {DIMENSIONS_CTE} SELECT * FROM dim_vendor"
DIM_PAYMENT_TYPE_SQL = f"WITH {STAGING_CTE}, {DIMENSIONS_CTE} SELECT * FROM dim_payment_type"
DIM_PICKUP_LOCATION_SQL = f"WITH {STAGING_CTE}, {DIMENSIONS_CTE} SELECT * FROM dim_pickup_location"
DIM_DROPOFF_LOCATION_SQL = (f"WITH {STAGING_CTE}, {DIMENSIONS_CTE}"
                            " SELECT * FROM dim_dropoff_location")

FACT_TRIP_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"

VENDOR_SUMMARY_SQL = (
    f"WITH {FACT_CTE} SELECT v.vendor_name, CAST(count(*) AS BIGINT) AS total_viajes,"
    f" {_mean2('f.trip_distance')} AS distancia_promedio,"
    f" {_mean2('f.total_amount')} AS monto_promedio"
    " FROM fact f LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key"
    " GROUP BY v.vendor_name ORDER BY total_viajes DESC, v.vendor_name")

MONTHLY_VENDOR_SUMMARY_SQL = (
    f"WITH {FACT_CTE} SELECT CAST(month(f.trip_date) AS INTEGER) AS trip_month, v.vendor_name,"
    f" CAST(count(*) AS BIGINT) AS total_viajes,"
    f" {_mean2('f.trip_distance')} AS distancia_promedio,"
    f" {_mean2('f.total_amount')} AS monto_promedio"
    " FROM fact f LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key"
    " GROUP BY 1, 2 ORDER BY 1, total_viajes DESC, 2")

PAYMENT_SUMMARY_SQL = (
    f"WITH {FACT_CTE} SELECT p.payment_type_name, CAST(count(*) AS BIGINT) AS total_viajes,"
    f" {_mean2('f.total_amount')} AS promedio_total"
    " FROM fact f LEFT JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key"
    " GROUP BY p.payment_type_name ORDER BY total_viajes DESC, p.payment_type_name")

OVERALL_SUMMARY_SQL = (
    f"WITH {FACT_CTE} SELECT CAST(count(*) AS BIGINT) AS total_viajes,"
    " CAST(sum(trip_count) AS BIGINT) AS suma_trip_count,"
    f" {_mean2('trip_distance')} AS distancia_promedio,"
    f" {_mean2('total_amount')} AS monto_promedio,"
    f" {_mean2('trip_duration_minutes')} AS duracion_promedio_min FROM fact")

PICKUP_LOCATION_SUMMARY_SQL = (
    f"WITH {FACT_CTE} SELECT d.pickup_location_name, CAST(count(*) AS BIGINT) AS trips,"
    f" {_mean2('f.trip_distance')} AS avg_distance, {_mean2('f.total_amount')} AS avg_total"
    " FROM fact f JOIN dim_pickup_location d ON f.pickup_location_key = d.pickup_location_key"
    " GROUP BY d.pickup_location_name")

ZONE_PAIR_SUMMARY_SQL = (
    f"WITH {FACT_CTE} SELECT pu.pickup_location_name, dr.dropoff_location_name,"
    f" CAST(count(*) AS BIGINT) AS trips, {_mean2('f.trip_distance')} AS avg_distance,"
    f" {_mean2('f.total_amount')} AS avg_total FROM fact f"
    " JOIN dim_pickup_location pu ON f.pickup_location_key = pu.pickup_location_key"
    " JOIN dim_dropoff_location dr ON f.dropoff_location_key = dr.dropoff_location_key"
    " GROUP BY pu.pickup_location_name, dr.dropoff_location_name")

_CUBE_NAMES = "vendor_name, payment_type_name, pickup_location_name, dropoff_location_name"
TRIP_CUBE_SQL = (
    f"WITH {FACT_CTE} SELECT {_CUBE_NAMES}, CAST(count(*) AS BIGINT) AS trips, "
    + ", ".join(f"CAST(sum({c}) AS DECIMAL(22,2)) AS {c}_sum" for c in (
        "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
        "trip_duration_minutes"))
    + " FROM fact JOIN dim_vendor USING (vendor_key) JOIN dim_payment_type USING (payment_type_key)"
    " JOIN dim_pickup_location USING (pickup_location_key)"
    f" JOIN dim_dropoff_location USING (dropoff_location_key) GROUP BY CUBE ({_CUBE_NAMES})")

# What became of the raw records of each pickup month.
RECONCILE_LAYERS_SQL = (
    f"WITH {CLEANED_CTE}, tuples AS (SELECT {STAGING_COLUMNS_SQL}, count(*) AS copies,"
    " coalesce(pickup_datetime IS NOT NULL AND dropoff_datetime > pickup_datetime"
    " AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    " AND trip_distance IS NOT NULL AND fare_amount >= 0 AND total_amount >= 0, false) AS valid"
    " FROM cleaned GROUP BY ALL)"
    " SELECT CAST(year(trip_date) AS INTEGER) AS pickup_year,"
    " CAST(month(trip_date) AS INTEGER) AS pickup_month,"
    " CAST(sum(copies) AS BIGINT) AS raw_records, CAST(sum(copies - 1) AS BIGINT) AS surplus_copies,"
    " count(*) FILTER (NOT valid) AS rejected, count(*) FILTER (valid) AS staged,"
    " count(*) FILTER (valid AND year(trip_date) <> 2025) AS off_year,"
    " count(*) FILTER (valid AND year(trip_date) = 2025 AND vendor_id IS NULL) AS without_vendor,"
    " count(*) FILTER (valid AND year(trip_date) = 2025 AND vendor_id IS NOT NULL) AS fact_rows"
    " FROM tuples GROUP BY 1, 2")

DAILY_TRIP_SUMMARY_SQL = (
    f"WITH {FACT_CTE} SELECT trip_date, CAST(count(*) AS BIGINT) AS trips,"
    " CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount_sum,"
    f" {_mean2('trip_duration_minutes')} AS avg_duration_minutes FROM fact GROUP BY trip_date"
    " ORDER BY trip_date")

ENRICH_WITH_DIMENSIONS_SQL = (
    f"WITH {FACT_CTE} SELECT f.trip_date, v.vendor_name, p.payment_type_name, f.trip_distance,"
    " f.fare_amount, f.tip_amount, f.tolls_amount, f.total_amount, f.trip_duration_minutes"
    " FROM fact f LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key"
    " LEFT JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key")

TABLE_ROW_COUNTS_SQL = (
    f"WITH {FACT_CTE} SELECT 'stg_trip_2025' AS tabla, CAST(count(*) AS BIGINT) AS total FROM stg"
    " UNION ALL SELECT 'fact_trip', CAST(count(*) AS BIGINT) FROM fact")

DIMENSION_COUNTS_SQL = (
    f"WITH {STAGING_CTE}, {DIMENSIONS_CTE}"
    " SELECT 'dim_vendor' AS tabla, CAST(count(*) AS BIGINT) AS total FROM dim_vendor"
    " UNION ALL SELECT 'dim_payment_type', CAST(count(*) AS BIGINT) FROM dim_payment_type"
    " UNION ALL SELECT 'dim_pickup_location', CAST(count(*) AS BIGINT) FROM dim_pickup_location"
    " UNION ALL SELECT 'dim_dropoff_location', CAST(count(*) AS BIGINT)"
    " FROM dim_dropoff_location")

STREAM_DAILY_TRIP_COUNTS_SQL = (f"WITH {STAGING_CTE} SELECT trip_date, CAST(count(*) AS BIGINT)"
                                " AS trips FROM stg GROUP BY trip_date")

# Audits of a sound build: no repeated keys, no NULLs, no orphans.
CHECK_UNIQUE_SQL = (
    f"WITH {FACT_CTE}, u AS ("
    " SELECT 'stg_trip_2025' AS table_name, 'trip_hash' AS column_name, trip_hash AS key_value,"
    " count(*) AS copies FROM stg GROUP BY trip_hash HAVING count(*) > 1"
    + "".join(
        f" UNION ALL SELECT '{t}', '{c}', CAST({c} AS VARCHAR), count(*) FROM {t}"
        f" GROUP BY {c} HAVING count(*) > 1"
        for t, n in [("dim_vendor", "vendor"), ("dim_payment_type", "payment_type"),
                     ("dim_pickup_location", "pickup_location"),
                     ("dim_dropoff_location", "dropoff_location")]
        for c in (f"{n}_id", f"{n}_key"))
    + " UNION ALL SELECT 'fact_trip', 'trip_key', CAST(trip_key AS VARCHAR), count(*) FROM fact"
    " GROUP BY trip_key HAVING count(*) > 1)"
    " SELECT table_name, column_name, key_value, CAST(copies AS BIGINT) AS copies FROM u")

_NOT_NULL = [("stg", "stg_trip_2025", ["trip_hash", "pickup_datetime", "dropoff_datetime",
                                       "payment_type_id"]),
             ("fact", "fact_trip", ["trip_key", "trip_date", "pickup_datetime",
                                    "dropoff_datetime", "vendor_key", "payment_type_key",
                                    "pickup_location_key", "dropoff_location_key",
                                    "trip_count"])] + [
    (t, t, [f"{n}_key", f"{n}_id", f"{n}_name"])
    for t, n in [("dim_vendor", "vendor"), ("dim_payment_type", "payment_type"),
                 ("dim_pickup_location", "pickup_location"),
                 ("dim_dropoff_location", "dropoff_location")]]

CHECK_NOT_NULL_SQL = f"WITH {FACT_CTE} " + " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, '{c}' AS column_name,"
    f" CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {cte}"
    for cte, label, cols in _NOT_NULL for c in cols)

CHECK_FOREIGN_KEYS_SQL = f"WITH {FACT_CTE} " + " UNION ALL ".join(
    f"SELECT '{n}_key' AS column_name, '{t}' AS dimension_table,"
    f" CAST(count(*) AS BIGINT) AS orphan_count FROM fact f"
    f" WHERE f.{n}_key IS NULL OR f.{n}_key NOT IN (SELECT {n}_key FROM {t})"
    for t, n in [("dim_vendor", "vendor"), ("dim_payment_type", "payment_type"),
                 ("dim_pickup_location", "pickup_location"),
                 ("dim_dropoff_location", "dropoff_location")])

LOAD_FACT_BY_MONTH_SQL = (
    f"WITH {FACT_CTE} SELECT CAST(month(trip_date) AS INTEGER) AS trip_month,"
    " CAST(count(*) AS BIGINT) AS row_count, min(trip_key) AS first_trip_key,"
    " max(trip_key) AS last_trip_key FROM fact GROUP BY 1")

PUBLISH_BY_DATE_SQL = (f"WITH {FACT_CTE} SELECT *, CAST(month(trip_date) AS INTEGER)"
                       " AS trip_month FROM fact")

FACT_SAMPLE_ROWS_SQL = (
    f"WITH {FACT_CTE} SELECT trip_key, trip_date, pickup_datetime, dropoff_datetime, vendor_key,"
    " payment_type_key, pickup_location_key, dropoff_location_key, trip_count, trip_distance,"
    " total_amount FROM fact WHERE trip_key <= 20")

_CLEAN_COUNTS = (
    "SELECT 'stg_trip_2025' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg"
    " UNION ALL SELECT 'dim_vendor', count(*) FROM dim_vendor"
    " UNION ALL SELECT 'dim_payment_type', count(*) FROM dim_payment_type"
    " UNION ALL SELECT 'dim_pickup_location', count(*) FROM dim_pickup_location"
    " UNION ALL SELECT 'dim_dropoff_location', count(*) FROM dim_dropoff_location"
    " UNION ALL SELECT 'fact_trip', count(*) FROM fact")

BUILD_CLEAN_LAYER_SQL = f"WITH {FACT_CTE} {_CLEAN_COUNTS}"

BUILD_WAREHOUSE_SQL = FACT_TRIP_SQL

SINK_TABLE_SQL = f"WITH {STAGING_CTE} SELECT * FROM stg UNION ALL SELECT * FROM stg"

FACT_DATE_RANGE_SQL = (f"WITH {FACT_CTE} SELECT * FROM fact WHERE trip_date >= DATE '2025-03-01'"
                       " AND trip_date < DATE '2025-04-15'")
