"""Publishing tables to an external relational database over JDBC.

Each table is written in parallel by Spark's JDBC writer into a side table
``{table}__incoming``; only when every table is written are the side tables
swapped in, one short DDL transaction per table on the driver. A failed write
therefore leaves the earlier copies in place. Unique keys are checked with the
audits before anything is written and declared as primary keys afterwards.

The swap uses ``ALTER TABLE ... RENAME TO`` by default; pass ``rename_sql``
for databases that spell a rename differently. No database ships with this
library, so this module needs a reachable server to run against.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.audits import check_unique

ALTER_RENAME = "ALTER TABLE {schema}.{old} RENAME TO {new}"


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def export_tables(tables: Mapping[str, DataFrame], url: str, schema: str,
                  properties: Mapping[str, str], keys: Mapping[str, Sequence[str]],
                  partitions: int | None = None, rename_sql: str = ALTER_RENAME) -> None:
    """Replace ``schema.{name}`` with each frame; fail before writing on a repeated key."""
    for name, df in tables.items():
        cols = list(keys.get(name, []))
        if cols and check_unique(df, name, cols).limit(1).count():
            raise ValueError(f"{name}: repeated values in unique key {cols}")
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df = df.repartition(partitions) if partitions else df
        (df.write.format("jdbc")
         .options(url=url, dbtable=f"{schema}.{name}__incoming", **dict(properties))
         .mode("overwrite").save())
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for name in tables:
            stmt.execute(f"DROP TABLE IF EXISTS {schema}.{name}")
            stmt.execute(rename_sql.format(schema=schema, old=f"{name}__incoming", new=name))
            if keys.get(name):
                stmt.execute(f"ALTER TABLE {schema}.{name} ADD PRIMARY KEY "
                             f"({', '.join(keys[name])})")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_table(spark: SparkSession, url: str, schema: str, name: str,
               properties: Mapping[str, str]) -> DataFrame:
    """Read a published table back; timestamps without zone stay ``timestamp_ntz``."""
    return (spark.read.format("jdbc")
            .options(url=url, dbtable=f"{schema}.{name}", preferTimestampNTZ="true",
                     **dict(properties)).load()
            .select("*"))
