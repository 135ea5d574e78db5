"""Run one job from the command line: ``python -m farebox JOB TABLES_DIR``.

The job's result is shown, or written as Parquet with ``--out``. Spark
settings (master, ``spark.checkpoint.dir`` for stored tables, memory) come
from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farebox.plans import jobs


# Functions of the job module that build parts for jobs rather than return a result.
HELPERS = {"new_warehouse", "run_timestamp", "clean_layer_from_trips", "published_files",
           "raw_trips"}


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and getattr(f, "__module__", "") == jobs.__name__
                  and not n.startswith("_") and n not in HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the input tables as NAME.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
