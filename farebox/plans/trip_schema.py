"""Column names and fixed values of the monthly trip files and the clean layer."""

from __future__ import annotations

# The 20 source columns of a monthly trip file, in file order and under their
# source spelling. The fingerprint hashes them in this order.
SOURCE_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# The same 20 columns after the loader's snake-case renaming.
RAW_COLUMNS = [
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

# Raw columns that hold whole numbers, and those that hold amounts, whatever type a file stores them as.
WHOLE_NUMBER_COLUMNS = ["vendor_id", "passenger_count", "ratecode_id", "pu_location_id", "do_location_id", "payment_type"]
AMOUNT_COLUMNS = ["trip_distance", *RAW_COLUMNS[10:]]

# Column naming the monthly file a record came from in the stacked tables.
SOURCE_FILE = "source_file"

# Lineage columns appended by the raw load.
LINEAGE_COLUMNS = ["source_year", "source_month", "source_file_url", "ingested_at"]

# Money columns of staging in staging column order; NULL becomes 0 before cents.
STAGING_MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
]

# The 23 staging columns, in table order.
STAGING_COLUMNS = [
    "trip_hash",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    *STAGING_MONEY,
    "trip_date",
    "trip_duration_minutes",
]

# The 15 fact columns, in table order.
FACT_COLUMNS = [
    "trip_key",
    "trip_date",
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_key",
    "payment_type_key",
    "pickup_location_key",
    "dropoff_location_key",
    "trip_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_duration_minutes",
]

# Fact measures, copied from staging as decimal(12,2).
FACT_MEASURES = [
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_duration_minutes",
]

# Vendor labels; any other vendor id is 'unknown_vendor'.
VENDOR_LABELS = {1: "vendor_1", 2: "vendor_2"}
VENDOR_FALLBACK = "unknown_vendor"

# Payment-type labels; any other code is 'other_payment_type'.
PAYMENT_LABELS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided_trip",
}
PAYMENT_FALLBACK = "other_payment_type"

# Payment code given to a missing or non-positive payment type.
UNKNOWN_PAYMENT_CODE = 5

# Passenger counts outside this inclusive range become NULL.
PASSENGER_RANGE = (1, 8)

# Staging validity rules in the order a reject reports the first failure.
REJECT_REASONS = [
    "missing_pickup",
    "missing_dropoff",
    "dropoff_not_after_pickup",
    "missing_pickup_location",
    "missing_dropoff_location",
    "missing_distance",
    "negative_fare",
    "negative_total",
]

# Clean-layer table names.
STAGING_TABLE = "stg_trip_{year}"
DIMENSION_TABLES = ["dim_vendor", "dim_payment_type", "dim_pickup_location", "dim_dropoff_location"]
FACT_TABLE = "fact_trip"
