"""Schemas across files: normalized names, type drift, and unions by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farebox.functions.names import normalize_column_name, normalized_names


def column_types(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, str]:
    """Normalized column name -> stored SQL type name (``int``, ``timestamp_ntz``, ...)."""
    names = normalized_names([f.name for f in df.schema.fields if f.name not in exclude])
    types = [f.dataType.simpleString() for f in df.schema.fields if f.name not in exclude]
    return dict(zip(names, types, strict=True))


def name_mapping_rows(table: str, df: DataFrame, exclude: Sequence[str] = ()) -> list[tuple]:
    """``(table, source_column, normalized_column)`` for each column of a frame."""
    cols = [c for c in df.columns if c not in exclude]
    normalized_names(cols)  # a collision is an error naming both columns
    return [(table, c, normalize_column_name(c)) for c in cols]


def union_by_name(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Union frames by column name; a missing column is NULL and types widen.

    Spark's set-operation coercion widens ``int`` to ``bigint`` and ``bigint``
    to ``double`` so values keep their numeric value.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def drift_report(types_by_source: dict[str, dict[str, str]], first: str, second: str) -> list[tuple]:
    """Rows ``(column, type_first, type_second, drift)`` over the union of columns."""
    a, b = types_by_source[first], types_by_source[second]
    names = list(dict.fromkeys([*a, *b]))
    return [(n, a.get(n), b.get(n), a.get(n) != b.get(n)) for n in names]
