"""DuckDB SQL stating what the request, landing and raw-layer queries return (test oracles)."""

from __future__ import annotations

from farebox.plans.warehouse_sql import _CLEAN_COUNTS, FACT_CTE

VALIDATED_CTE = (
    "v AS (SELECT request_id, CAST(requested_at AS TIMESTAMP) AS requested_at,"
    " coalesce(dataset, 'yellow') AS dataset, CAST(coalesce(year, 2025) AS INTEGER) AS year,"
    " CAST(coalesce(months, [1, 2, 3, 4]) AS INTEGER[]) AS months,"
    " coalesce(force_download, false) AS force_download,"
    " CAST(coalesce(batch_size, 50000) AS INTEGER) AS batch_size, months AS given_months"
    " FROM (SELECT DISTINCT ON (request_id) * FROM ingest_requests)),"
    " vv AS (SELECT *, len(months) > 0 AND coalesce(list_bool_and(list_transform(months,"
    " lambda m: coalesce(m BETWEEN 1 AND 12, false))), true) AS valid FROM v)")

VALIDATE_INGEST_REQUESTS_SQL = (
    f"WITH {VALIDATED_CTE} SELECT request_id, requested_at, dataset, year, months,"
    " force_download, batch_size, valid, CASE WHEN valid THEN NULL WHEN len(months) = 0"
    " THEN 'empty_months' ELSE 'month_out_of_range' END AS error FROM vv")

DECISIONS_CTE = (
    f"{VALIDATED_CTE}, e AS (SELECT request_id, requested_at, dataset, year, force_download,"
    " CAST(s AS INTEGER) AS seq, months[s] AS month FROM vv, generate_series(1, len(months))"
    " AS g(s) WHERE valid),"
    " f AS (SELECT e.*, printf('%s_tripdata_%04d-%02d.parquet', dataset, year, month)"
    " AS file_name FROM e),"
    " j AS (SELECT f.*, t.file_name AS known, t.landed_at FROM f LEFT JOIN trip_files t"
    " ON f.file_name = t.file_name),"
    " k AS (SELECT *, min(CASE WHEN known IS NULL THEN seq END) OVER (PARTITION BY request_id)"
    " AS stop FROM j),"
    " d AS (SELECT request_id, requested_at, seq, dataset, year, month, file_name,"
    " force_download, CASE WHEN known IS NULL THEN 'not_found' WHEN force_download"
    " THEN 'download' WHEN landed_at IS NULL AND row_number() OVER (PARTITION BY file_name"
    " ORDER BY requested_at, request_id, seq) = 1 THEN 'download' ELSE 'reuse' END AS action"
    " FROM k WHERE stop IS NULL OR seq <= stop)")

LAND_INCREMENTAL_SQL = f"WITH {DECISIONS_CTE} SELECT request_id, seq, file_name, action FROM d"

TRIGGER_CLEAN_AFTER_RAW_SQL = (
    f"WITH {DECISIONS_CTE}, nf AS (SELECT request_id, max(CASE WHEN action = 'not_found'"
    " THEN 1 ELSE 0 END) AS nf FROM d GROUP BY request_id),"
    " c AS (SELECT vv.*, vv.valid AND coalesce(nf.nf, 0) = 0 AS completed FROM vv"
    " LEFT JOIN nf USING (request_id)),"
    " t AS (SELECT *, completed AND coalesce(given_months, CAST([] AS INTEGER[]))"
    " = [9, 10, 11, 12] AS triggers_clean FROM c)"
    " SELECT request_id, completed, triggers_clean,"
    " CASE WHEN triggers_clean THEN year END AS clean_year,"
    " CASE WHEN triggers_clean THEN dataset END AS clean_dataset FROM t")

_PERIOD = ("CAST(substr(source_file, 17, 4) AS INTEGER) AS source_year,"
           " CAST(substr(source_file, 22, 2) AS INTEGER) AS source_month")

UNION_MONTHS_SQL = (
    "SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,"
    " trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,"
    " PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,"
    " fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,"
    " total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee,"
    f" {_PERIOD} FROM yellow_trips")

LOAD_ROW_COUNTS_SQL = (
    f"SELECT {_PERIOD}, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT source_file"
    " FROM yellow_trips UNION ALL SELECT source_file FROM yellow_trips_2024) GROUP BY 1, 2")

LAYER_INVENTORY_SQL = (
    f"WITH {FACT_CTE}, c AS ({_CLEAN_COUNTS})"
    " SELECT 'raw' AS layer, replace(replace(source_file, '.parquet', ''), '-', '_')"
    " AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT source_file"
    " FROM yellow_trips UNION ALL SELECT source_file FROM yellow_trips_2024) GROUP BY 2"
    " UNION ALL SELECT 'clean', table_name, row_count FROM c")

ACCEPTANCE_CHECKS_SQL = (
    f"WITH {FACT_CTE}, m AS ("
    " SELECT 'raw_periods_2025' AS check_name, (SELECT count(DISTINCT source_file)"
    " FROM yellow_trips) AS value, 12 AS expected"
    " UNION ALL SELECT 'clean_tables', 6, 6"
    " UNION ALL SELECT 'staging_null_payment_type_id', (SELECT count(*) FROM stg"
    " WHERE payment_type_id IS NULL), 0"
    " UNION ALL SELECT 'fact_null_payment_type_key', (SELECT count(*) FROM fact"
    " WHERE payment_type_key IS NULL), 0"
    " UNION ALL SELECT 'staging_rows', (SELECT count(*) FROM stg), NULL"
    " UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM fact), NULL"
    " UNION ALL SELECT 'sum_trip_count_minus_fact_rows', (SELECT sum(trip_count) - count(*)"
    " FROM fact), 0)"
    " SELECT check_name, CAST(value AS BIGINT) AS value, CAST(expected AS BIGINT) AS expected,"
    " expected IS NULL OR value = expected AS passed FROM m")

_NORMALIZED = ("lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
               "trim(column_name), '[^A-Za-z0-9_]+', '_', 'g'), '(.)([A-Z][a-z]+)', '\\1_\\2',"
               " 'g'), '([a-z0-9])([A-Z])', '\\1_\\2', 'g'), '_+', '_', 'g'), '_'))")

_COLUMNS = ("SELECT '{t}' AS table_name, column_name, column_type FROM (DESCRIBE {t})"
            " WHERE column_name <> 'source_file'")

NORMALIZE_COLUMNS_SQL = (
    "SELECT table_name, column_name AS source_column, "
    f"{_NORMALIZED} AS normalized_column FROM ("
    + _COLUMNS.format(t="yellow_trips") + " UNION ALL " + _COLUMNS.format(t="yellow_trips_2024")
    + ")")

_TYPE = ("CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'"
         " WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'"
         " WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END")

COMPARE_FILE_SCHEMAS_SQL = (
    f"WITH a AS (SELECT {_NORMALIZED} AS n, {_TYPE} AS ty FROM ("
    + _COLUMNS.format(t="yellow_trips_2024") + ")),"
    f" b AS (SELECT {_NORMALIZED} AS n, {_TYPE} AS ty FROM ("
    + _COLUMNS.format(t="yellow_trips") + "))"
    " SELECT coalesce(a.n, b.n) AS column_name, a.ty AS type_2024, b.ty AS type_2025,"
    " a.ty IS DISTINCT FROM b.ty AS drift FROM a FULL OUTER JOIN b ON a.n = b.n")
