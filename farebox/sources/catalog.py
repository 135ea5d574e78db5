"""Named tables in the session catalog.

``write_table`` replaces or appends to a named table. A replace leaves
nothing of the earlier contents: the new rows are written to a fresh folder
first and the table is then pointed at it, so the table is never read and
overwritten by the same job and a failed write leaves the earlier copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.tables import COMPRESSION, write_parquet


def write_table(df: DataFrame, name: str, mode: str = "replace") -> None:
    """Write ``df`` to the named table; ``mode`` is ``replace`` or ``append``."""
    spark = df.sparkSession
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', got {mode!r}")
    exists = spark.catalog.tableExists(name)
    if mode == "append" and exists:
        df.write.mode("append").insertInto(name)
        return
    database = name.split(".")[0] if "." in name else None
    base = (spark.catalog.getDatabase(database).locationUri if database
            else spark.conf.get("spark.sql.warehouse.dir"))
    path = f"{base.rstrip('/')}/{name.split('.')[-1]}-{uuid.uuid4().hex[:12]}"
    write_parquet(df, path, "errorifexists")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", compression=COMPRESSION)


def register_tables(spark: SparkSession, database: str, paths: dict[str, str],
                    location: str | None = None) -> list[str]:
    """Create ``database`` if needed and point one catalog table at each stored folder.

    Earlier registrations of the same names are replaced; the stored data is
    not touched. Returns the qualified table names.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    names = []
    for table, path in paths.items():
        name = f"{database}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        names.append(name)
    return names


def scan_table(spark: SparkSession, name_or_query: str) -> DataFrame:
    """A stored table by name, or the result of a SQL query over registered tables."""
    text = name_or_query.strip()
    if " " in text or text.lower().startswith(("select", "with")):
        return spark.sql(text)
    return spark.table(text)
