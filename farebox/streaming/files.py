"""Monthly files as a stream: landed copies read by Spark's file source.

Each monthly file lands as ``{root}/landed_copy={name}/part-*.parquet``. The
file source picks up new part files in arrival order and records what it has
read in the query checkpoint, so a restarted query neither skips nor repeats
a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.sources.landing import COPY_COLUMN

LANDED_PATTERN = r"^(.+)_tripdata_(\d{4})_(\d{2})$"


def landed_stream(spark: SparkSession, landing_root: str, record_schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed records with the ``landed_copy`` name of their file."""
    schema = StructType([*record_schema.fields, StructField(COPY_COLUMN, StringType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_root)


def landed_year(c: str = COPY_COLUMN) -> Column:
    return F.regexp_extract(F.col(c), LANDED_PATTERN, 2).cast("int")


def landed_month(c: str = COPY_COLUMN) -> Column:
    return F.regexp_extract(F.col(c), LANDED_PATTERN, 3).cast("int")
