"""Intermediate tables of the corpus operators, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.workspace import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: later reads, and tasks rerun after an executor is
    lost, start from the files.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
