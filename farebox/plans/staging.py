"""Staging: clean, fingerprint, validate and deduplicate raw trip records.

The staging value rules, applied to the 20 raw values of a record (NaN counts
as NULL):

- ``vendor_id`` is the vendor code; both times are kept as given;
- ``passenger_count`` is kept if 1..8, else NULL;
- ``trip_distance`` is rounded to cents if >= 0, else NULL;
- rate code, pickup and dropoff zone are kept if > 0, else NULL;
- ``store_and_fwd_flag`` is trimmed of spaces, an empty flag becomes NULL;
- ``payment_type_id`` is the payment code if > 0, else 5 (unknown);
- each money column: NULL becomes 0, then cents;
- ``trip_date`` is the pickup date and ``trip_duration_minutes`` the elapsed
  minutes rounded half away from zero to 2 places.

A record is valid when, on cleaned values, both times are present, dropoff is
after pickup, both zones and the distance are present, and fare and total are
>= 0. Staging holds one row per distinct raw tuple that is valid.

Every cleaned value is a function of the raw tuple, so records sharing a
fingerprint clean to identical rows. Staging therefore filters first (the
filter reaches the scan) and then groups by the fingerprint alone, carrying the
cleaned row as ``max(struct(...))``. Spark plans this as a partial aggregate
before the shuffle: copies collapse map-side, so even a tuple copied a
billion times costs one row per task in the exchange, and the exchange is
keyed on the fingerprint's 16 bytes instead of all 23 columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import nan_to_null
from farebox.functions.names import normalized_names
from farebox.functions.rows import fingerprint, minutes_between
from farebox.operators.cleaning import (
    blank_to_null,
    non_negative_cents,
    null_outside_range,
    positive_or_default,
    positive_or_null,
    zero_filled_cents,
)
from farebox.plans.trip_schema import (
    AMOUNT_COLUMNS,
    PASSENGER_RANGE,
    RAW_COLUMNS,
    REJECT_REASONS,
    STAGING_COLUMNS,
    STAGING_MONEY,
    UNKNOWN_PAYMENT_CODE,
    WHOLE_NUMBER_COLUMNS,
)
from farebox.sources.tables import small_parts
from farebox.workspace import shared_root

# Repeated tuples, at 8 bytes each, that are sent to every task to find their records.
MOST_REPEATED = 4_000_000
# Fewer records are shuffled sooner than they are read again.
LEAST_SPLIT = 1_000_000

CLEANED_COLUMNS = [c for c in STAGING_COLUMNS if c != "trip_hash"]


def normalize_source_names(df: DataFrame) -> DataFrame:
    """Rename every column of a trip file to its snake-case raw name."""
    return df.toDF(*normalized_names(df.columns))


def with_raw_columns(df: DataFrame) -> DataFrame:
    """The 20 raw columns; those that older files lack are null."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in RAW_COLUMNS])


def _raw(name: str, df: DataFrame) -> Column:
    """A raw column with NaN read as NULL for floating-point types."""
    dtype = df.schema[name].dataType.simpleString()
    if dtype in ("double", "float"):
        return nan_to_null(name)
    return F.col(name)


def _as_text(name: str, df: DataFrame) -> Column:
    """A raw value as text, the same for equal numbers of different types."""
    dtype, value = df.schema[name].dataType.simpleString(), _raw(name, df)
    if name in WHOLE_NUMBER_COLUMNS and dtype in ("double", "float"):
        whole = (value == F.floor(value)) & (F.abs(value) < 1e15)
        return F.when(whole, F.when(whole, value).cast("bigint").cast("string")).otherwise(value.cast("string"))
    if name in AMOUNT_COLUMNS:
        value = value.cast("double") + F.lit(0.0)  # which turns -0.0 into 0.0
    return value.cast("string")


def tuple_number(df: DataFrame) -> Column:
    """A 64-bit number of a raw record's 20 values, much cheaper than its fingerprint.

    Records of equal fingerprints have equal numbers; a few different records may share one.
    """
    def plain(name: str) -> Column:
        dtype, value = df.schema[name].dataType.simpleString(), _raw(name, df)
        if dtype in ("double", "float"):
            return value.cast("double") + F.lit(0.0)  # which turns -0.0 into 0.0
        if dtype == "string":
            return F.coalesce(value, F.lit(""))
        return value.cast("timestamp_ntz") if dtype == "timestamp" else value
    return F.xxhash64(*[plain(c) for c in RAW_COLUMNS])


def trip_fingerprint(df: DataFrame) -> Column:
    """MD5 of the 20 raw values of a normalized trip frame, in file order."""
    return fingerprint([_as_text(c, df) for c in RAW_COLUMNS])


def cleaned_values(df: DataFrame) -> list[Column]:
    """The 22 cleaned staging columns (all but ``trip_hash``) of a raw frame."""
    pickup = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    dropoff = F.col("tpep_dropoff_datetime").cast("timestamp_ntz")
    low, high = PASSENGER_RANGE
    money = {c: zero_filled_cents(_raw(c, df)).alias(c) for c in STAGING_MONEY}
    return [
        F.col("vendor_id").cast("int").alias("vendor_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        null_outside_range(_raw("passenger_count", df), low, high).alias("passenger_count"),
        non_negative_cents(_raw("trip_distance", df)).alias("trip_distance"),
        positive_or_null(_raw("ratecode_id", df)).alias("rate_code_id"),
        blank_to_null("store_and_fwd_flag").alias("store_and_fwd_flag"),
        positive_or_null(_raw("pu_location_id", df)).alias("pickup_location_id"),
        positive_or_null(_raw("do_location_id", df)).alias("dropoff_location_id"),
        positive_or_default(_raw("payment_type", df), UNKNOWN_PAYMENT_CODE).alias("payment_type_id"),
        *[money[c] for c in STAGING_MONEY],
        pickup.cast("date").alias("trip_date"),
        minutes_between(pickup, dropoff).alias("trip_duration_minutes"),
    ]


def clean_trip_values(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply the staging value rules to every record, without filter or dedupe.

    ``keep`` names raw columns (such as ``source_file``) to carry in front.
    """
    keep = keep or []
    return raw.select(*[F.col(c) for c in keep], *cleaned_values(raw))


def with_trip_hash(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``trip_hash`` followed by the 22 cleaned columns, plus ``keep`` columns in front."""
    keep = keep or []
    return raw.select(*[F.col(c) for c in keep], trip_fingerprint(raw).alias("trip_hash"),
                      *cleaned_values(raw))


def is_valid_trip() -> Column:
    """The staging validity rule on cleaned columns."""
    return (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & F.col("pickup_location_id").isNotNull()
        & F.col("dropoff_location_id").isNotNull()
        & F.col("trip_distance").isNotNull()
        & (F.col("fare_amount") >= 0)
        & (F.col("total_amount") >= 0)
    )


def reject_reason() -> Column:
    """The first staging rule a cleaned record fails, or NULL if it is valid."""
    tests = [
        F.col("pickup_datetime").isNull(),
        F.col("dropoff_datetime").isNull(),
        ~(F.col("dropoff_datetime") > F.col("pickup_datetime")),
        F.col("pickup_location_id").isNull(),
        F.col("dropoff_location_id").isNull(),
        F.col("trip_distance").isNull(),
        ~(F.col("fare_amount") >= 0),
        ~(F.col("total_amount") >= 0),
    ]
    expr = None
    for test, reason in zip(tests, REJECT_REASONS, strict=True):
        expr = F.when(test, reason) if expr is None else expr.when(test, reason)
    return expr


def filter_valid_trips(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned records that pass the staging rules, copies kept."""
    return clean_trip_values(raw, keep).where(is_valid_trip())


def one_row_per_hash(cleaned: DataFrame, with_copies: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Collapse cleaned rows sharing ``trip_hash`` into one (their values are equal).

    Rows whose ``trip_hash`` is in ``known`` are left out.
    """
    key = F.unhex("trip_hash").alias("__key")
    aggs = [F.max(F.struct(*CLEANED_COLUMNS)).alias("__row")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = cleaned.groupBy(key).agg(*aggs)
    if known is not None:
        out = out.join(known.select(key), "__key", "left_anti")
    return out.select(F.lower(F.hex("__key")).alias("trip_hash"), *[F.col(f"__row.{c}").alias(c) for c in CLEANED_COLUMNS],
                      *(["copies"] if with_copies else []))


def stage_trips(raw: DataFrame, with_copies: bool = False, known: DataFrame | None = None) -> DataFrame:
    """The 23-column staging table: one row per distinct valid raw tuple.

    ``with_copies`` adds ``copies``, the number of records holding the tuple;
    tuples whose ``trip_hash`` is in ``known`` are left out.
    """
    return one_row_per_hash(with_trip_hash(raw).where(is_valid_trip()), with_copies, known)


def split_copies(raw: DataFrame, least: int = LEAST_SPLIT,
                 most: int = MOST_REPEATED) -> tuple[DataFrame, DataFrame] | None:
    """The records of ``raw`` that have no copy, and all others, found by their ``tuple_number``.

    Only the numbers are shuffled, and those that repeat are sent to every task. None if
    that does not pay: with fewer than ``least`` records, or more than ``most`` repeated numbers.
    """
    if raw.count() < least:
        return None
    number = "__number"
    shared_root(raw.sparkSession)  # the repeated numbers are checkpointed there
    numbered = raw.select(*RAW_COLUMNS, tuple_number(raw).alias(number))
    with small_parts(raw.sparkSession):
        repeated = numbered.groupBy(number).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(number).checkpoint()
    if repeated.count() > most:
        return None
    once, others = (numbered.join(F.broadcast(repeated), number, how).drop(number) for how in ("left_anti", "left_semi"))
    return once, others


def dedupe_by_fingerprint(raw: DataFrame) -> DataFrame:
    """One row per distinct raw tuple, with no filter, and ``copies`` per tuple."""
    return one_row_per_hash(with_trip_hash(raw), with_copies=True)


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Distinct raw tuples that staging drops, with the first failing rule.

    Copies fail the same rule, so valid records are left out before the rest are grouped.
    """
    failing = with_trip_hash(raw).where(reject_reason().isNotNull())
    return one_row_per_hash(failing, with_copies=True).withColumn("reason", reject_reason())


def filter_period(staging: DataFrame, year: int, month: int) -> DataFrame:
    """Staging rows whose pickup date lies in one calendar month.

    December ends on 1 January of the next year; the bounds are literals, so
    Parquet min/max statistics skip row groups outside the month.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    start = f"{year:04d}-{month:02d}-01"
    end = f"{year + 1:04d}-01-01" if month == 12 else f"{year:04d}-{month + 1:02d}-01"
    d = F.col("trip_date")
    return staging.where((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))
