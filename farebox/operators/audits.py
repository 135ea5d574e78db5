"""Table audits that stand in for database constraints.

Each audit returns a DataFrame of findings, empty (or all zero) on a table
that meets its constraints, so callers can store, show or assert on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small, join_lookup
from farebox.workspace import shared_root


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def may_repeat(df: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` that can hold a repeated value of ``column``.

    Numbers of one block of 64 are all different if as many bits are set as there are rows.
    Texts are all different if their 64-bit hashes are, which are shorter to shuffle and to keep.
    """
    kind = df.schema[column].dataType.typeName()
    if kind not in ("integer", "long", "string"):
        return df
    shared_root(df.sparkSession)  # the blocks are checkpointed there
    rows = F.count(F.lit(1)).alias("__rows")
    if kind == "string":
        block = F.xxhash64(column)
        crowded = df.groupBy(block.alias("__block")).agg(rows).where("__rows > 1")
    else:
        value = F.col(column).cast("long")
        block, bit = F.shiftright(value, 6), F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))
        crowded = (df.groupBy(block.alias("__block")).agg(rows, F.bit_or(bit).alias("__bits"))
                   .where(F.coalesce(F.bit_count("__bits"), F.lit(0)) < F.col("__rows")))
    crowded = crowded.select("__block").checkpoint()
    return df.select(column).join(broadcast_if_small(crowded), block.eqNullSafe(F.col("__block")), "left_semi")


def check_unique(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, key_value, copies`` for each value seen more than once.

    One grouping per column; each is a partial aggregate, so a hot value
    shuffles one row per task. Whole numbers are first checked 64 at a time and texts
    by their hashes, and only those that can be repeated are grouped one by one.
    """
    parts = [may_repeat(df, c).groupBy(F.col(c).cast("string").alias("key_value"))
             .agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1)
             .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     "key_value", F.col("copies").cast("long"))
             for c in columns]
    return _union(parts)


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, null_count`` for each column, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}")
                      for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', `__n{i}`" for i, c in enumerate(columns))
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)"),
    ).withColumn("null_count", F.col("null_count").cast("long"))


def check_foreign_keys(fact: DataFrame, dimensions: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """``column_name, dimension_table, orphan_count``: rows whose key is NULL or has no member.

    ``dimensions`` maps each key column of ``fact`` to its dimension's name and table,
    which has the key under the same name. The fact table is read once for all of them.
    """
    found = fact.select(*dimensions)
    for column, (_, members) in dimensions.items():
        members = members.select(column).distinct().withColumn(f"__in_{column}", F.lit(True))
        found = join_lookup(found, members, column, "left")
    counts = found.agg(*[F.count_if(F.col(f"__in_{c}").isNull()).cast("long").alias(c) for c in dimensions])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(table).alias("dimension_table"), F.col(c).alias("orphan_count"))
        for c, (table, _) in dimensions.items()])))
