"""Stored tables of a warehouse: one Parquet folder per table under a root.

``Warehouse`` writes and reads the layers of one warehouse root. A full
replace rewrites the table folder; a partition replace uses Spark's dynamic
partition overwrite, so only the partitions present in the written frame are
replaced and all others stay untouched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OPEN_FILES = 64
PART_BYTES = 32 << 20
COMPRESSION = "zstd"  # fingerprints are written as text, which faster codecs leave at twice their size


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (any Hadoop-readable scheme)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (empty if it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def paths_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[tuple[StructType, list[str]]]:
    """Group Parquet files or folders by the schema in their footers, keeping their order.

    Only footers are read, a few at a time; files of one schema can then be scanned together.
    """
    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in zip(paths, schemas, strict=True):
        groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(groups.values())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path``, replacing any earlier one."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a small file written by ``write_marker``, or None if absent."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def open_partitions(spark: SparkSession, most: int = OPEN_FILES) -> Iterator[None]:
    """Let each task write up to ``most`` partitions side by side.

    Otherwise Spark sorts a task's rows by partition first and holds them all in memory for it.
    """
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most)):
        yield


@contextmanager
def small_parts(spark: SparkSession, most: int = PART_BYTES) -> Iterator[None]:
    """Let each task read at most about ``most`` bytes of stored files, however large the tables are.

    What a task sorts or groups in memory is bounded by it. Spark's own limit leaves most rows of
    a table with many small files to a few tasks, since it counts a small file as a large one.
    """
    with _setting(spark, "spark.sql.files.maxPartitionBytes", str(most)):
        yield


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None, dynamic: bool = False) -> None:
    """Write ``df`` as Parquet; ``dynamic`` replaces only the written partitions."""
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with open_partitions(df.sparkSession), small_parts(df.sparkSession):
        writer.parquet(path)


@dataclass
class Warehouse:
    """The stored tables of one warehouse root, laid out as ``root/layer/table``."""

    spark: SparkSession
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace (or append to) a table and return it read back."""
        write_parquet(df, self.path(layer, table), mode, partition_by)
        return self.read(layer, table)

    def replace_partitions(self, df: DataFrame, layer: str, table: str,
                           partition_by: Sequence[str]) -> None:
        """Replace only the partitions of ``table`` that ``df`` holds rows for."""
        write_parquet(df, self.path(layer, table), "overwrite", partition_by, dynamic=True)

    def empty_partitions(self, layer: str, table: str, column: str, values: Sequence[int]) -> None:
        """Leave the given partitions of ``table`` without rows."""
        if not values:
            return
        schema = self.read(layer, table).drop(column).schema
        for v in values:
            write_parquet(self.spark.createDataFrame([], schema),
                          f"{self.path(layer, table)}/{column}={v}")

    def read(self, layer: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(layer, table))
        return df.select(*columns) if columns else df

    def row_count(self, layer: str, table: str) -> int:
        """Row count of a stored table (answered from Parquet footers)."""
        return self.read(layer, table).count()
