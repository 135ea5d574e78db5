"""Monthly trip files, in a folder or as stacked tables, and the period a file name stands for.

A monthly file is named ``{dataset}_tripdata_{YYYY}-{MM}.parquet``. A folder of such
files is read as it is published (``read_monthly_files``). Stacked tables hold every
record of many files with a ``source_file`` column naming the file; reading one period
is a filter on that column, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import list_names, paths_by_schema

FILE_PATTERN = r"^(.+)_tripdata_(\d{4})-(\d{2})\.parquet$"
PERIOD_MARK = "_tripdata_"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_name(dataset: str, year: int, month: int) -> str:
    """Name of the monthly file of one period."""
    return f"{dataset}_tripdata_{year:04d}-{month:02d}.parquet"


def file_name_col(dataset: Column, year: Column, month: Column) -> Column:
    """Column form of ``file_name``."""
    return F.format_string("%s_tripdata_%04d-%02d.parquet", dataset, year, month)


def file_dataset(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, FILE_PATTERN, 1)


def file_year(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, FILE_PATTERN, 2).cast("int")


def file_month(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, FILE_PATTERN, 3).cast("int")


def landing_name(file: str) -> str:
    """Name of a landed copy: the file name with ``_`` in place of ``-``."""
    return file.removesuffix(".parquet").replace("-", "_")


def check_months(months: Sequence[int]) -> list[int]:
    """Validate a month list: non-empty and every month in 1..12."""
    months = list(months)
    if not months:
        raise ValueError("the month list is empty")
    bad = [m for m in months if not isinstance(m, int) or not 1 <= m <= 12]
    if bad:
        raise ValueError(f"months outside 1..12: {bad}")
    return months


def read_monthly_files(spark: SparkSession, folder: str, dataset: str, year: int,
                       months: Sequence[int] = tuple(range(1, 13))) -> list[tuple[list[str], DataFrame]]:
    """Records of the monthly files in ``folder``: (file names, frame) per schema among them.

    Column names and types are those of the files, plus ``source_file``. Every file is
    scanned once, together with those of the same schema. A month without a file is an
    error, raised before any record is read.
    """
    names = [file_name(dataset, year, m) for m in check_months(months)]
    absent = sorted(set(names) - set(list_names(spark, folder)))
    if absent:
        raise FileNotFoundError(f"{folder} lacks {absent}")
    # A file may be a folder of part files, so its period is looked for in the whole path. This is done
    # for every record, so it is cut out: a regular expression takes several times as long.
    period = F.substring(F.substring_index("_metadata.file_path", f"{PERIOD_MARK}{year:04d}-", -1), 1, 2)
    name = F.concat(F.lit(f"{dataset}{PERIOD_MARK}{year:04d}-"), period, F.lit(".parquet"))
    return [([p.rsplit("/", 1)[1] for p in paths],
             spark.read.schema(schema).parquet(*paths).select("*", name.alias("source_file")))
            for schema, paths in paths_by_schema(spark, [f"{folder.rstrip('/')}/{n}" for n in sorted(set(names))])]


def scan_monthly_parquet(stacked: DataFrame, dataset: str, year: int,
                         months: Sequence[int]) -> DataFrame:
    """Records of the requested monthly files, columns and values unchanged.

    The month list is checked before anything is read.
    """
    months = check_months(months)
    names = sorted({file_name(dataset, year, m) for m in months})
    return stacked.where(F.col("source_file").isin(names))
