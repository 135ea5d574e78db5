"""Ingestion requests: validation with defaults, and the landing decisions of a replay.

A request names a dataset, a year and a list of months to load. Requests run
in ``requested_at`` order; a request logged twice runs once. Each month
resolves to the file ``{dataset}_tripdata_{YYYY}-{MM}.parquet``; a request
stops at the first name missing from the file catalogue. A file is
downloaded to the landing area when forced or when no copy has landed yet
(an earlier download of the same replay counts as a copy); otherwise the
landed copy is reused.

Everything here is a DataFrame expression over the request log and the file
catalogue: the per-file replay order is a window over a file's few requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small
from farebox.sources.trip_files import file_name_col

# Values an unset request field takes.
DEFAULT_DATASET = "yellow"
DEFAULT_YEAR = 2025
DEFAULT_MONTHS = [1, 2, 3, 4]
DEFAULT_FORCE_DOWNLOAD = False
DEFAULT_BATCH_SIZE = 50000

# The month list that marks the last load of a year and starts the clean build.
LAST_MONTHS = [9, 10, 11, 12]


def _months_literal(months: list[int]) -> Column:
    return F.array(*[F.lit(m).cast("int") for m in months])


def validated_requests(requests: DataFrame) -> DataFrame:
    """One row per request id with defaults applied, ``valid``, ``error`` and ``given_months``.

    ``given_months`` keeps the month list exactly as logged (NULL if unset).
    """
    months = F.coalesce(F.col("months"), _months_literal(DEFAULT_MONTHS))
    in_range = F.forall(months, lambda m: F.coalesce(m.between(1, 12), F.lit(False)))
    valid = (F.size(months) > 0) & in_range
    return (requests.dropDuplicates(["request_id"])
            .select(
                F.col("request_id").cast("long").alias("request_id"),
                F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
                F.coalesce(F.col("dataset"), F.lit(DEFAULT_DATASET)).alias("dataset"),
                F.coalesce(F.col("year"), F.lit(DEFAULT_YEAR)).cast("int").alias("year"),
                months.cast("array<int>").alias("months"),
                F.coalesce(F.col("force_download"), F.lit(DEFAULT_FORCE_DOWNLOAD))
                .alias("force_download"),
                F.coalesce(F.col("batch_size"), F.lit(DEFAULT_BATCH_SIZE)).cast("int")
                .alias("batch_size"),
                valid.alias("valid"),
                F.when(valid, F.lit(None).cast("string"))
                .when(F.size(months) == 0, "empty_months")
                .otherwise("month_out_of_range").alias("error"),
                F.col("months").cast("array<int>").alias("given_months"),
            ))


def validate_ingest_requests(requests: DataFrame) -> DataFrame:
    """One row per request id, unset fields defaulted, with ``valid`` and ``error``."""
    return validated_requests(requests).drop("given_months")


def period_decisions(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Landing decision per (request, month) of a replay of the valid requests.

    Columns: ``request_id, requested_at, seq, dataset, year, month, file_name,
    force_download, action`` with action ``download``, ``reuse`` or
    ``not_found``. Months after a request's first ``not_found`` give no row.
    """
    valid = validated_requests(requests).where(F.col("valid"))
    months = valid.select("request_id", "requested_at", "dataset", "year", "force_download",
                          F.posexplode("months").alias("pos", "month"))
    files = catalogue.select(F.col("file_name").alias("__file"),
                             F.col("landed_at").alias("__landed_at"))
    per_month = (months
                 .withColumn("seq", (F.col("pos") + 1).cast("int"))
                 .withColumn("file_name", file_name_col(F.col("dataset"), F.col("year"),
                                                        F.col("month")))
                 .join(broadcast_if_small(files), F.col("file_name") == F.col("__file"), "left"))
    by_request = Window.partitionBy("request_id")
    stop = F.min(F.when(F.col("__file").isNull(), F.col("seq"))).over(by_request)
    kept = (per_month.withColumn("__stop", stop)
            .where(F.col("__stop").isNull() | (F.col("seq") <= F.col("__stop"))))
    replay = (Window.partitionBy("file_name")
              .orderBy("requested_at", "request_id", "seq"))
    first_of_file = F.row_number().over(replay) == 1
    action = (F.when(F.col("__file").isNull(), "not_found")
              .when(F.col("force_download"), "download")
              .when(F.col("__landed_at").isNull() & first_of_file, "download")
              .otherwise("reuse"))
    return kept.select("request_id", "requested_at", "seq", "dataset", "year",
                       F.col("month").cast("int").alias("month"), "file_name",
                       "force_download", action.alias("action"))


def land_incremental(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``request_id, seq, file_name, action`` for every requested period of the replay."""
    return period_decisions(requests, catalogue).select("request_id", "seq", "file_name", "action")


def trigger_clean_after_raw(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per request: completed, and whether it starts the clean build (months exactly 9-12)."""
    validated = validated_requests(requests)
    not_found = (period_decisions(requests, catalogue)
                 .groupBy("request_id")
                 .agg(F.max((F.col("action") == "not_found").cast("int")).alias("__nf")))
    completed = F.col("valid") & (F.coalesce(F.col("__nf"), F.lit(0)) == 0)
    given = F.coalesce(F.col("given_months"), F.array().cast("array<int>"))
    triggers = completed & (given == _months_literal(LAST_MONTHS))
    return (validated.join(not_found, "request_id", "left")
            .select("request_id", "requested_at",
                    completed.alias("completed"),
                    triggers.alias("triggers_clean"),
                    F.when(triggers, F.col("year")).alias("clean_year"),
                    F.when(triggers, F.col("dataset")).alias("clean_dataset")))


@dataclass(frozen=True)
class PeriodLoad:
    """One step of a replay: load ``file_name`` as period (year, month)."""

    request_id: int
    seq: int
    dataset: str
    year: int
    month: int
    file_name: str
    action: str
