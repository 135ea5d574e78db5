"""Reshard a stored corpus to new capacities while moving the fewest bytes.

The old layout is what the table's files hold. Old shards and new shards form a
flow network: old shard sizes are supplies, new capacities are demands, and a
byte costs 0 on the way to the new shard that takes over its old shard, else 1.
Each new shard takes over at most one old one, so the successive-shortest-path
method needs two phases: fill all free arcs, then send what is left over the
arcs of cost 1 wherever there is room. Taking over the largest old shards keeps
the most bytes in place.

Shards move in blocks, hash ranges of an old shard's documents. Their number
depends on the shard counts, not on the data, so the solver on the driver works
on a table of bounded size. Rows that stay are written by the task that reads
them; only moved rows are shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from farebox.operators.joins import broadcast_if_small
from farebox.workspace import fresh_dir

BLOCKS_PER_SHARD = 500


def record_bytes(text: Column) -> Column:
    """Stored size of a document: its UTF-8 bytes and an 8-byte length; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def transfers(old_sizes: dict[str, int], capacities: Sequence[float]) -> dict[tuple[str, int], float]:
    """Bytes to send from each old shard to each new one at least cost.

    ``capacities`` must add up to the old sizes. Only arcs with bytes are returned.
    """
    flow: dict[tuple[str, int], float] = {}
    by_size = sorted(old_sizes, key=lambda s: (-old_sizes[s], s))
    heirs = sorted(range(len(capacities)), key=lambda j: (-capacities[j], j))
    left, room = dict(old_sizes), list(capacities)
    for old, new in zip(by_size, heirs, strict=False):
        sent = min(left[old], room[new])
        if sent > 0:
            flow[old, new] = sent
            left[old] -= sent
            room[new] -= sent
    open_shards = [j for j in heirs if room[j] > 0]
    for old in by_size:
        while left[old] > 1e-6 and open_shards:
            new = open_shards[-1]
            sent = min(left[old], room[new])
            flow[old, new] = flow.get((old, new), 0) + sent
            left[old] -= sent
            room[new] -= sent
            if room[new] <= 1e-6:
                open_shards.pop()
    return flow


def place_blocks(blocks: list[tuple[str, int, int]], capacities: Sequence[float]) -> list[tuple[str, int, int, bool]]:
    """Round the flow to whole blocks: (old, block, bytes) to (old, block, shard, stays).

    Large blocks go first, each to the arc of its old shard with the most bytes
    still to send, so small blocks even out the rest.
    """
    sizes: dict[str, int] = defaultdict(int)
    for old, _, size in blocks:
        sizes[old] += size
    flow = transfers(sizes, capacities)
    arcs: dict[str, list[tuple[float, int]]] = defaultdict(list)
    for (old, new), sent in flow.items():
        heapq.heappush(arcs[old], (-sent, new))
    home = dict(zip(sorted(sizes, key=lambda s: (-sizes[s], s)),
                    sorted(range(len(capacities)), key=lambda j: (-capacities[j], j)), strict=False))
    placed = []
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        sent, new = arcs[old][0]
        heapq.heapreplace(arcs[old], (sent + size, new))
        placed.append((old, block, new, home.get(old) == new))
    return placed


def reshard(docs: DataFrame, shards: int = 24, weights: Sequence[float] | None = None,
            id_col: str = "doc_id", text_col: str = "text", old_shard: Column | None = None) -> str:
    """Write ``docs`` as new shards and return the folder, with one ``shard=N`` folder each.

    New shards get equal bytes, or shares by ``weights``. ``old_shard`` says where
    a row lies now; without it, that is the file it is read from. Null texts count
    8 bytes, null and repeated ids are placed like others, extra columns are
    written too (but for one named ``shard``, which the new number replaces), and an empty table gives a
    folder without shards.
    """
    old = F.coalesce(old_shard if old_shard is not None else F.input_file_name(), F.lit(""))
    kept = [c for c in docs.columns if c != "shard"]
    rows = docs.select(*kept, old.alias("__old"))
    count_old = rows.select("__old").distinct().count()
    per_old = max(1, -(-shards * BLOCKS_PER_SHARD // max(1, count_old)))
    rows = rows.withColumn("__block", F.pmod(F.xxhash64(id_col), F.lit(per_old)).cast("int"))
    sizes = rows.groupBy("__old", "__block").agg(F.sum(record_bytes(F.col(text_col))).alias("bytes"))
    blocks = [(r[0], r[1], r[2]) for r in sizes.collect()]
    total, shares = sum(b[2] for b in blocks), list(weights or [1.0] * shards)
    placed = place_blocks(blocks, [total * w / sum(shares) for w in shares])
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "shards")
    moves = broadcast_if_small(spark.createDataFrame(
        placed, "__old string, __block int, shard int, __stays boolean"))
    placed_rows = rows.join(moves, ["__old", "__block"])
    out = placed_rows.where("__stays").select(*kept, "shard")
    out.write.partitionBy("shard").parquet(path)
    # By shard and block, so that a large shard is written by many tasks.
    moved = placed_rows.where("not __stays").repartition("shard", "__block").select(*kept, "shard")
    moved.write.mode("append").partitionBy("shard").parquet(path)
    return path


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """The rows of a resharded ``docs`` with ``shard`` and ``slot``.

    A slot is a row's place in its shard, from 0 without gaps: its place in its
    file after the rows of the shard's earlier files.
    """
    schema = docs.select(*[c for c in docs.columns if c != "shard"]).schema.add("shard", IntegerType())
    rows = (docs.sparkSession.read.schema(schema).parquet(path)
            .select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row")))
    earlier = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("shard", "__file").agg(F.count(F.lit(1)).alias("__rows"))
             .withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("__rows"))
    return (rows.join(broadcast_if_small(files), ["shard", "__file"])
            .withColumn("slot", F.col("__before") + F.col("__row")).drop("__file", "__row", "__before"))
