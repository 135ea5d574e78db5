"""Streaming staging: add each arriving valid trip tuple once, and keep daily counts.

Every arriving record is fingerprinted, cleaned and validated as the batch
staging job does (all stateless, row by row), then deduplicated on
``trip_hash`` with Structured Streaming's ``dropDuplicates``. The fingerprints
seen so far live in the query's state store, sharded by ``trip_hash`` over the
state partitions, so each micro-batch looks up only its own fingerprints: the
cost of a batch grows with the batch, not with the staged table, and a copy
arriving months later is still never added twice. The state has no
watermark on purpose; it holds one small entry per distinct valid tuple and
is kept in RocksDB (on local disk, snapshotted to the checkpoint folder), not
in executor memory.

Copies of a tuple clean to the same row and pass or fail validity together,
so filtering before the dedupe gives the batch staging's rows.

Each batch writes its new rows into its own ``batch_id`` partition with
dynamic partition overwrite. A batch replayed after a failure recomputes the
same rows from the previous state version and rewrites that partition, so it
adds nothing. The per-date counts of a batch's new rows go to a small
``batch_id``-partitioned delta table the same way; the running count of a
date is the sum of its deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.plans.staging import is_valid_trip, normalize_source_names, with_trip_hash
from farebox.plans.trip_schema import STAGING_COLUMNS
from farebox.sources.landing import COPY_COLUMN
from farebox.sources.tables import write_parquet
from farebox.streaming.files import landed_stream

BATCH = "batch_id"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def new_valid_trips(records: DataFrame) -> DataFrame:
    """Valid staging rows of a record stream, each fingerprint once over the stream's life."""
    staged = with_trip_hash(normalize_source_names(records.drop(COPY_COLUMN)))
    return staged.where(is_valid_trip()).dropDuplicates(["trip_hash"])


def _write_batch(staging_root: str, counts_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long")).persist()
        try:
            write_parquet(new_rows, staging_root, "overwrite", [BATCH], dynamic=True)
            deltas = (new_rows.groupBy(BATCH, "trip_date")
                      .agg(F.count(F.lit(1)).alias("trips")))
            write_parquet(deltas, counts_root, "overwrite", [BATCH], dynamic=True)
        finally:
            new_rows.unpersist()
    return handle


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose another non-default store.

    The store is fixed in the checkpoint by a query's first run.
    """
    if spark.conf.get(STATE_STORE, MEMORY_STORE) == MEMORY_STORE:
        spark.conf.set(STATE_STORE, ROCKSDB_STORE)


def run_stage_stream(spark: SparkSession, landing_root: str, record_schema: StructType,
                     staging_root: str, counts_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Stage every landed file not yet processed, then stop (an ``availableNow`` run)."""
    use_disk_state_store(spark)
    stream = landed_stream(spark, landing_root, record_schema, max_files_per_trigger)
    query = (new_valid_trips(stream).writeStream
             .foreachBatch(_write_batch(staging_root, counts_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_streamed_staging(spark: SparkSession, staging_root: str) -> DataFrame:
    return spark.read.parquet(staging_root).select(*STAGING_COLUMNS)


def read_daily_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """``trip_date, trips``: the running count per pickup date over all batches so far."""
    return (spark.read.parquet(counts_root).groupBy("trip_date")
            .agg(F.sum("trips").cast("long").alias("trips")))
