"""farebox: a Spark-native warehouse for monthly taxi-trip files.

The package turns monthly Parquet files of trip records into a raw layer with
lineage, a deduplicated staging table, four dimensions and a fact table, and
profiles, audits and reports on them. Everything is expressed with the
DataFrame API so Catalyst can prune columns, push filters into the Parquet scan
and pick join strategies; Python only orchestrates.

Subpackages:

- ``functions``: Column -> Column helpers (cents, fingerprints, labels, names).
- ``operators``: general DataFrame -> DataFrame operators (cleaning, dedupe,
  dense keys, profiling, audits, imputation, schema union).
- ``sources``: readers and writers (trip files, CSV, tables, raw layer,
  landing area, JDBC).
- ``plans``: the composed trip jobs (staging, dimensions, fact, reports,
  request handling, raw load, warehouse build).
- ``streaming``: Structured Streaming versions of raw ingest and staging.
"""

__version__ = "0.1.0"
