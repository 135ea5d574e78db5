"""Loading published monthly files into the raw layer by replaying the request log.

Requests run in ``requested_at`` order (see ``farebox.plans.requests``). For
each request the files it downloads, and those without a landed copy, are copied
to the landing area. All its files are then loaded from their landed copies in
one Spark job that replaces exactly their periods, so reuse needs no source.
After a request's load commits, a marker under ``_load_log`` records it; a
rerun after a stop skips recorded requests and redoes the rest. Because a load
replaces whole periods, a period left half-written by a stop is rewritten in
full, and no period is ever doubled.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.plans.requests import PeriodLoad, period_decisions
from farebox.functions.names import normalized_names
from farebox.operators.joins import join_lookup
from farebox.sources.landing import LandingArea
from farebox.sources.raw_layer import RawLayer
from farebox.sources.tables import path_exists, write_marker
from farebox.sources.trip_files import FILE_PATTERN, file_month, file_year, read_monthly_files

log = logging.getLogger(__name__)


@dataclass
class PublishedFiles:
    """Where the contents of published monthly files come from.

    ``stacked`` maps a year to a table holding the records of that year's
    files with a ``source_file`` column; ``catalogue`` lists every published
    file with its ``source_url``.
    """

    stacked: dict[int, DataFrame]
    catalogue: DataFrame

    def records(self, year: int, files: Sequence[str]) -> DataFrame | None:
        table = self.stacked.get(year)
        if table is None:
            return None
        return table.where(F.col("source_file").isin(sorted(set(files))))


def with_lineage(records: DataFrame, catalogue: DataFrame, ingested_at: str) -> DataFrame:
    """Records of published files under snake-case names plus the four lineage columns.

    Period and URL come from each record's ``source_file``; the catalogue is a
    bounded list of published files and is broadcast after a size check.
    """
    data_cols = [c for c in records.columns if c != "source_file"]
    names = normalized_names(data_cols)
    urls = catalogue.select(F.col("file_name").alias("source_file"), "source_url",
                            file_year("file_name").alias("listed_year"), file_month("file_name").alias("listed_month"))
    return join_lookup(records, urls, "source_file", "left").select(
        *[F.col(f"`{c}`").alias(n) for c, n in zip(data_cols, names, strict=True)],
        F.coalesce("listed_year", file_year("source_file")).alias("source_year"),
        F.coalesce("listed_month", file_month("source_file")).alias("source_month"),
        F.col("source_url").alias("source_file_url"),
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"))


def load_files(raw: RawLayer, published: PublishedFiles, year: int, files: Sequence[str],
               ingested_at: str) -> None:
    """Load the records of ``files`` (all of one year) into their raw periods."""
    records = published.records(year, files)
    if records is not None:
        write_and_report(raw, with_lineage(records, published.catalogue, ingested_at), files)


def write_and_report(raw: RawLayer, records: DataFrame, files: Sequence[str]) -> dict[str, int]:
    """Replace the periods of ``records`` and log the rows loaded per dataset and period.

    Rows are counted while they are written. Returns them by file; tasks that ran twice
    after a lost executor can count twice, so use ``RawLayer.row_counts`` for exact figures.
    """
    metrics = Observation()
    files = sorted(set(files))
    periods = [re.fullmatch(FILE_PATTERN, f).groups() for f in files]
    counts = [F.count_if((F.col("source_year") == int(y)) & (F.col("source_month") == int(m))).alias(f)
              for f, (_, y, m) in zip(files, periods, strict=True)]
    raw.write_periods(records.observe(metrics, *counts))
    rows = metrics.get
    for f, (dataset, y, m) in zip(files, periods, strict=True):
        log.info("loaded %s %s-%s: %d rows", dataset, y, m, rows[f])
    return rows


def load_monthly_files(spark: SparkSession, folder: str, dataset: str, year: int, raw: RawLayer,
                       ingested_at: str) -> None:
    """Load the twelve monthly files of a year from the folder they are published in.

    Each period keeps the column types of its file. A missing file is an error before
    anything is loaded; a file without records loads nothing.
    """
    for files, records in read_monthly_files(spark, folder, dataset, year):
        urls = spark.createDataFrame([(f, f"{folder.rstrip('/')}/{f}") for f in files], "file_name string, source_url string")
        write_and_report(raw, with_lineage(records, urls, ingested_at), files)


def _marker(raw: RawLayer, request_id: int) -> str:
    return f"{raw.root}/_load_log/request_id={request_id}"


def plan_replay(requests: DataFrame, catalogue: DataFrame) -> list[list[PeriodLoad]]:
    """The replay's steps grouped per request, in run order (a small metadata collect)."""
    rows = (period_decisions(requests, catalogue)
            .orderBy("requested_at", "request_id", "seq").collect())
    grouped: dict[int, list[PeriodLoad]] = {}
    for r in rows:
        grouped.setdefault(r["request_id"], []).append(PeriodLoad(
            r["request_id"], r["seq"], r["dataset"], r["year"], r["month"], r["file_name"],
            r["action"]))
    return list(grouped.values())


def replay_raw_load(spark: SparkSession, requests: DataFrame, published: PublishedFiles,
                    raw: RawLayer, landing: LandingArea, ingested_at: str,
                    resume: bool = True, after_request: Callable[[int], None] | None = None,
                    hooked: Collection[int] | None = None) -> list[int]:
    """Replay the request log into ``raw``; returns the request ids run by this call.

    A later load of a period replaces an earlier one with the same file contents, so
    requests between which nothing reads the raw layer are loaded together: each of
    their files is landed and loaded once, in one job per year, and the markers of a
    year's requests are written after its job commits. ``after_request`` (e.g. a clean
    build) runs after each request, or only after those in ``hooked``, and finds the
    periods of all requests up to that one loaded.

    A request counts as run only after its hook: if the hook fails, a rerun
    loads the request again, which replaces its periods, and runs the hook.
    """
    plan = plan_replay(requests, published.catalogue)
    pending = [steps for steps in plan
               if not (resume and path_exists(spark, _marker(raw, steps[0].request_id)))]
    together: list[list[PeriodLoad]] = []
    for steps in pending:
        together.append(steps)
        request_id = steps[0].request_id
        stops = after_request is not None and (hooked is None or request_id in hooked)
        if not stops and steps is not pending[-1]:
            continue
        for year in sorted({s[0].year for s in together}):
            of_year = [s for s in together if s[0].year == year]
            _run_steps(raw, landing, published, [s for one in of_year for s in one], ingested_at)
            for done in of_year:
                if not (stops and done is steps):
                    write_marker(spark, _marker(raw, done[0].request_id), ingested_at)
        if stops:
            after_request(request_id)
            write_marker(spark, _marker(raw, request_id), ingested_at)
        together = []
    return [steps[0].request_id for steps in pending]


def _run_steps(raw: RawLayer, landing: LandingArea, published: PublishedFiles,
               steps: Sequence[PeriodLoad], ingested_at: str) -> None:
    """Land the downloads, then load every found file of ``steps`` from its landed copy."""
    found = [s for s in steps if s.action != "not_found"]
    for year in sorted({s.year for s in found}):
        steps_of_year = [s for s in found if s.year == year]
        files = sorted({s.file_name for s in steps_of_year})
        downloads = {s.file_name for s in steps_of_year if s.action == "download"}
        downloads = sorted(downloads | set(landing.missing(files)))
        records = published.records(year, downloads)
        if downloads and records is not None:
            landing.land(records, downloads)
        absent = landing.missing(files)
        if absent:
            raise FileNotFoundError(f"neither published nor landed: {absent}")
        write_and_report(raw, with_lineage(landing.read(files), published.catalogue, ingested_at), files)
