"""Surrogate keys.

``number_members`` numbers a member set 1..n by a natural order (a
dimension's distinct ids), in contiguous runs. ``sequential_keys`` numbers a large frame 1..N
without gaps such that every key of an earlier group is below every key of a
later group, without ever sending the whole frame, or a whole group, through
one task (``stored_keys`` does the same for a stored table without moving its rows):

1. count rows per group (one small aggregate, a row per group);
2. split each group into ``ceil(rows / rows_per_block)`` hash blocks of a
   unique tie-break column, so a hot group spreads over many blocks;
3. count rows per block and turn the counts into start offsets with a
   running sum over the small block table;
4. number rows inside each block by the tie-break column and add the offset.

Numbering depends only on the data, not on partitioning, so a recomputed
task after a lost executor reproduces the same keys.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small, join_lookup
from farebox.workspace import shared_root

DEFAULT_ROWS_PER_BLOCK = 2_000_000


def number_members(members: DataFrame, order_col: str, key_col: str) -> DataFrame:
    """Add ``key_col`` = 1..n by ascending ``order_col`` over distinct non-NULL members.

    Members are range-partitioned by the order column and stored, so that
    each task holds a contiguous run; a run's first key follows from the sizes
    of the runs before it (one row per task), and each task numbers its own.
    """
    run, before = "__run", "__before"
    shared_root(members.sparkSession)  # the runs are checkpointed there
    runs = members.repartitionByRange(order_col).withColumn(run, F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.groupBy(run).agg(F.count(F.lit(1)).alias("__rows")).select(
        run, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(run).orderBy(order_col)
    return (runs.join(F.broadcast(starts), run)
            .withColumn(key_col, (F.col(before) + F.row_number().over(within)).cast("int"))
            .drop(run, before))


def stored_keys(df: DataFrame, key_col: str, group_col: str, tiebreak_col: str,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``key_col`` = 1..N, dense, with earlier groups below later groups, by stored position.

    For rows read from Parquet files in which each group's rows follow one another. A
    row's key is its place in the file plus a number per group and file, so rows are
    neither shuffled nor sorted. Frames that are not read from files, or whose groups
    are scattered in them, are numbered by ``sequential_keys``.
    """
    file, row, shift = "__file", "__row", "__shift"
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    except AnalysisException:
        return sequential_keys(df, key_col, group_col, tiebreak_col, rows_per_block)
    runs = placed.groupBy(group_col, file).agg(
        F.count(F.lit(1)).alias("__rows"), F.min(row).alias("__first"), F.max(row).alias("__last")).checkpoint()
    if not runs.where(F.col("__last") - F.col("__first") + 1 != F.col("__rows")).isEmpty():
        return sequential_keys(df, key_col, group_col, tiebreak_col, rows_per_block)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("__rows").over(before.orderBy(group_col)), F.lit(0))
    groups = runs.groupBy(group_col).agg(F.sum("__rows").alias("__rows")).select(group_col, earlier.alias("__earlier"))
    in_group = F.coalesce(F.sum("__rows").over(before.partitionBy(group_col).orderBy(file)), F.lit(0))
    shifts = join_lookup(runs, groups, group_col).select(
        group_col, file, (F.col("__earlier") + in_group - F.col("__first") + 1).alias(shift)).checkpoint()
    return (join_lookup(placed, shifts, [group_col, file])
            .withColumn(key_col, (F.col(row) + F.col(shift)).cast("long")).drop(file, row, shift))


def sequential_keys(df: DataFrame, key_col: str, group_col: str, tiebreak_col: str,
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``key_col`` = 1..N, dense, with earlier groups below later groups.

    ``tiebreak_col`` must be unique; it orders rows inside a block so the
    numbering is deterministic. The two small tables (rows per group, start
    offset per block) are checkpointed once; their sizes are bounded by the
    number of groups and by ``N / rows_per_block`` plus the number of groups.
    Blocks are then assigned to output partitions by their offsets (at least
    ``spark.sql.shuffle.partitions`` of them, more when the data needs them),
    so each task numbers a contiguous run of groups (no sampling pass) and the
    output is ready for a write partitioned by a coarser time column. ``df`` is read
    three times; pass a frame that reads stored data.
    """
    block, part = "__block", "__part"
    groups = (df.groupBy(group_col).agg(F.count(F.lit(1)).alias("__rows"))
              .withColumn("__blocks", F.greatest(F.lit(1), F.ceil(
                  F.col("__rows") / F.lit(rows_per_block))).cast("long"))
              .checkpoint())
    total = groups.agg(F.sum("__rows")).first()[0] or 0
    with_block = (df.join(broadcast_if_small(groups.select(group_col, "__blocks")), group_col)
                  .withColumn(block, F.pmod(F.xxhash64(tiebreak_col), F.col("__blocks")))
                  .drop("__blocks"))
    min_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "1"))
    parts = max(1, -(-total // rows_per_block), min(min_parts, total))
    rows_per_part = max(1, -(-total // parts))
    order = Window.orderBy(group_col, block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (with_block.groupBy(group_col, block).agg(F.count(F.lit(1)).alias("__rows"))
               .withColumn("__offset", F.coalesce(F.sum("__rows").over(order), F.lit(0)))
               .withColumn(part, F.floor(F.col("__offset") / F.lit(rows_per_part)))
               .select(group_col, block, "__offset", part)
               .checkpoint())
    within = Window.partitionBy(part, group_col, block).orderBy(tiebreak_col)
    return (with_block.join(broadcast_if_small(offsets), [group_col, block])
            .repartitionById(parts, F.col(part).cast("int"))
            .withColumn(key_col, (F.col("__offset") + F.row_number().over(within)).cast("long"))
            .drop(block, "__offset", part))
