"""Code-to-label expressions for dimension members."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_label(c: Column | str, labels: Mapping[int, str], fallback: str) -> Column:
    """Map integer codes to labels; any other code (NULL included) gets ``fallback``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == code, label) if expr is None
                else expr.when(c == code, label))
    return F.lit(fallback) if expr is None else expr.otherwise(fallback)


def prefixed_label(c: Column | str, prefix: str) -> Column:
    """``prefix`` followed by the value in decimal digits, e.g. ``pickup_location_161``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(prefix), c.cast("string"))
