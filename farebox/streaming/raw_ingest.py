"""Streaming raw ingest: load each arriving monthly file into the raw table exactly once.

The stream watches the landing area with the file source, which keeps its
progress in the checkpoint. A batch tells which landed copies have new files;
each of these copies is then loaded whole and replaces its period. So a batch
replayed after a stop, a file spread over several batches, and a file that is
landed again all leave the period with the records of its current copy, once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.names import normalized_names
from farebox.operators.joins import broadcast_if_small
from farebox.sources.landing import COPY_COLUMN, landed_file_name
from farebox.sources.raw_layer import RawLayer
from farebox.streaming.files import landed_month, landed_stream, landed_year


def raw_records_with_lineage(landed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Landed records under snake-case names plus lineage; ``ingested_at`` is the load time in UTC."""
    data_cols = [c for c in landed.columns if c != COPY_COLUMN]
    urls = catalogue.select(F.col("file_name").alias("__file"), F.col("source_url"))
    joined = landed.withColumn("__file", landed_file_name()).join(
        broadcast_if_small(urls), "__file", "left")
    return joined.select(
        *[F.col(f"`{c}`").alias(n)
          for c, n in zip(data_cols, normalized_names(data_cols), strict=True)],
        landed_year().alias("source_year"),
        landed_month().alias("source_month"),
        F.col("source_url").alias("source_file_url"),
        F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")).alias("ingested_at"))


def _load_batch(landing_root: str, record_schema: StructType, catalogue: DataFrame,
                raw_root: str) -> Callable[[DataFrame, int], None]:
    schema = StructType([*record_schema.fields, StructField(COPY_COLUMN, StringType())])

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One name per monthly file of the batch; only the partition value is read.
        copies = [r[0] for r in batch.select(COPY_COLUMN).distinct().collect()]
        if copies:
            landed = (spark.read.schema(schema).parquet(landing_root)
                      .where(F.col(COPY_COLUMN).isin(copies)))
            RawLayer(spark, raw_root).write_periods(raw_records_with_lineage(landed, catalogue))
    return load


def run_raw_ingest(spark: SparkSession, landing_root: str, record_schema: StructType,
                   catalogue: DataFrame, raw_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet ingested, then stop (an ``availableNow`` run)."""
    stream = landed_stream(spark, landing_root, record_schema, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(_load_batch(landing_root, record_schema, catalogue, raw_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_streamed_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """The streamed raw table, columns in table order."""
    return RawLayer(spark, raw_root).read()
