"""Row-level expressions: fingerprints and elapsed time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(cols: Sequence[Column | str], sep: str = "|") -> Column:
    """MD5 hex of the values as text joined by ``sep``; NULL and NaN are ``''``.

    Two rows get one fingerprint exactly when their values are equal, a NULL
    counting as equal to an empty string. Floating-point columns should go
    through ``nan_to_null`` first so NaN renders as ``''`` too.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock minutes from ``start`` to ``end``, rounded half away to 2 places.

    Works on ``timestamp_ntz`` in microseconds, so a clock change or the
    session time zone never shifts it. NULL if either time is NULL.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(60_000_000).cast("decimal(20,0)"), 2).cast("decimal(18,2)")
